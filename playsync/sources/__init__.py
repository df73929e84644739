"""Readers for landed wire data: catalogue pages, user lists, webhooks, calls."""
