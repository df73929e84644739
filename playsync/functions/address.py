"""The caller address of an inbound webhook request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host:port with no colon or bracket in either part.
_HOST_PORT = r"^([^:\[\]]*):([^:\[\]]*)$"
# [host]:port, as used for IPv6 literals.
_BRACKETED_HOST_PORT = r"^\[([^\[\]]*)\]:([^:\[\]]*)$"


def client_address(xff: Column | str, real_ip: Column | str, remote: Column | str) -> Column:
    """Proxy headers first, then the socket address.

    The first comma-separated entry of X-Forwarded-For, trimmed of spaces,
    when that header is non-empty (even if the entry itself is empty); else
    X-Real-IP when non-empty; else the host part of ``host:port`` or
    ``[host]:port``; else the remote address unchanged.
    """
    xff_c = F.col(xff) if isinstance(xff, str) else xff
    real_c = F.col(real_ip) if isinstance(real_ip, str) else real_ip
    remote_c = F.col(remote) if isinstance(remote, str) else remote
    return (
        F.when(xff_c.isNotNull() & (xff_c != ""), F.trim(F.substring_index(xff_c, ",", 1)))
        .when(real_c.isNotNull() & (real_c != ""), real_c)
        .when(remote_c.rlike(_BRACKETED_HOST_PORT), F.regexp_extract(remote_c, _BRACKETED_HOST_PORT, 1))
        .when(remote_c.rlike(_HOST_PORT), F.regexp_extract(remote_c, _HOST_PORT, 1))
        .otherwise(remote_c)
    )
