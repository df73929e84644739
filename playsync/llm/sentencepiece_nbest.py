"""N-best SentencePiece segmentation, encoding and decoding.

The pieces that fit a text form a lattice.  A forward Viterbi pass finds the
best score from the start to every position.  A search from the end of the text
back to its start then uses these scores as its heuristic; they are exact, so
the first N complete paths it takes from its queue are the N best.

The merges of a BPE model are no sum of scores.  With ``model_first``, its own
segmentation of each word therefore leads, with the best path's score; the others
rank by scores that fall with the logarithm of a piece's merge rank, under which
most words come out as the model has them.

The lattice falls apart wherever no piece of the model holds the two characters on
both sides, as at the start of most words and between letters and punctuation.
For each distinct part between such places, and so for each word, a task finds once
the best path and how much the second best loses, for all new parts of a block of texts
side by side.  The N best paths of a text differ from its best one only in the few words
that lose least; just these are searched for their N best paths.
"""

from __future__ import annotations

import itertools
import math
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from heapq import nsmallest
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MEMO_WORDS, MEMO_IDS, MEMO_PATHS = 500_000, 8_000_000, 20_000
BLOCK_ROWS, BLOCK_CHARS = 512, 2 << 20
LONG, SIDE_BY_SIDE, ENCODED_AT_ONCE = 64, 4096, 256
_first = itemgetter(0)


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as unsigned 32-bit numbers: a memo of bytes is small, and the garbage collector need not search it."""
    return array("I", ids).tobytes()


def _points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class _Numbers:
    """Looks up many whole numbers at once: each one's value, or -1 if it has none."""

    def __init__(self, values: dict[int, int]):
        bits = (4 * len(values) + 4).bit_length()
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        keys, found = [-1] * (1 << bits), [-1] * (1 << bits)
        for (key, value), at in zip(values.items(), self._places(np.array(list(values), np.int64)).tolist()):
            while keys[at] >= 0:
                at = at + 1 & self._mask
            keys[at], found[at] = key, value
        self._keys, self._values = np.array(keys), np.array(found)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        values, other = self._values[at], np.flatnonzero(self._keys[at] != keys)
        while other.size:  # the place is taken by another number, or free
            taken = self._keys[at[other]] >= 0
            values[other[~taken]] = -1
            other = other[taken]
            at[other] = at[other] + 1 & self._mask
            values[other] = self._values[at[other]]
            other = other[self._keys[at[other]] != keys[other]]
        return values


class _Memo:
    """Of words and their parts: the best score, what the second best path loses (infinite if there is none), and the ids."""

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.scores, self.losses = np.zeros((2, 0))
        self.uses, self._ends, self._ids = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def add(self, words: list[str], scores: list[float], losses: list[float], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.scores, self.losses = np.append(self.scores, scores), np.append(self.losses, losses)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))
        self._ids = np.append(self._ids, ids)

    def find(self, words: list[str]) -> np.ndarray:
        """The rows of these words."""
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.uses[rows] += 1
        return rows

    def ids(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these rows one after another, and how many each has."""
        starts = self._ends[rows]
        sizes = self._ends[rows + 1] - starts
        return self._ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes

    def packed(self, word: str) -> bytes:
        """The ids of one word; nothing if it is not here."""
        row = self.rows.get(word)
        return b"" if row is None else self._ids[self._ends[row]:self._ends[row + 1]].tobytes()

    def make_room(self) -> None:
        """When full, keep the words found most often."""
        if len(self.rows) <= MEMO_WORDS and len(self._ids) <= MEMO_IDS:
            return
        words = list(self.rows)
        kept = np.argsort(-self.uses, kind="stable")[:MEMO_WORDS // 2]
        kept = kept[np.diff(self._ends)[kept] <= LONG]
        ids, sizes = self.ids(kept)
        self.rows = {words[k]: row for row, k in enumerate(kept.tolist())}
        self.scores, self.losses, self.uses = self.scores[kept], self.losses[kept], self.uses[kept] // 2
        self._ends, self._ids = np.append(0, np.cumsum(sizes)), ids


def read_model(path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceLattice:
    """Segments texts by the pieces of a SentencePiece BPE model.

    Characters without a piece, and a literal U+2581, become byte pieces, so
    decoding gives back every text exactly.
    """

    def __init__(self, model: bytes, n_best: int = 3, model_first: bool = False):
        import ahocorasick
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._encode = processor.encode if model_first else None
        size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        self.n_best = n_best
        self._byte = {int(self.pieces[i][3:5], 16): i for i in range(size) if processor.is_byte(i)}
        values = {i: b for b, i in self._byte.items()}
        self._shown = [bytes([values[i]]) if i in values else piece.replace(SPACE, " ").encode()
                       for i, piece in enumerate(self.pieces)]
        self._score = {self.pieces[i]: (-math.log(200 - min(processor.get_score(i), 0.0)), i) for i in range(size)
                       if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
                               or processor.is_unused(i))}
        self._longest = max(map(len, self._score))
        # A character read as bytes costs more than any known piece.
        self._byte_score = min((s for s, _ in self._score.values() if s > -1e8), default=0.0) - 10
        self._score = {p: (max(s, self._byte_score), i) for p, (s, i) in self._score.items()}
        self._single = {piece for piece in self._score if len(piece) == 1}
        self._arcs = ahocorasick.Automaton()
        for piece, (score, i) in self._score.items():
            self._arcs.add_word(piece, (len(piece), score, i))
        self._arcs.make_automaton()
        # Pairs of characters that some piece holds; the model merges nothing across any other pair.
        self._pairs = {shown[k:k + 2] for i, piece in enumerate(self.pieces) if i not in values
                       for shown in [piece.replace(SPACE, " ")] for k in range(len(shown) - 1)}
        self._joined = _Numbers({ord(a) << 21 | ord(b): 1 for a, b in self._pairs})
        # The pieces as a tree: from a node and a character to the next node.
        nodes = {"": 0}
        for piece in self._score:
            if self._single.issuperset(piece):
                for k in range(1, len(piece) + 1):
                    nodes.setdefault(piece[:k], len(nodes))
        self._next = _Numbers({nodes[start[:-1]] << 21 | ord(start[-1]): node for start, node in nodes.items() if start})
        scores, ids = zip(*(self._score.get(start, (-math.inf, 0)) for start in nodes))
        self._node_score, self._node_id, self._node_size = np.array(scores), np.array(ids), np.array(list(map(len, nodes)))
        held = set("".join(self.pieces))
        # The model merges nothing across a character of no piece, so many parts can be encoded at once with it between them.
        # Characters for private use are rare in texts, and their first byte stands for nothing else.
        self._guard = next(c for c in map(chr, range(0xE000, 0xF000)) if c not in held
                           and processor.encode(c)[-3:] == [self._byte.get(b) for b in c.encode()])
        self._guard_id = self._byte[0xEE]
        self._memo = _Memo()
        self._paths: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def _cut(self, word: str) -> list[str]:
        """The parts of a word that no piece leaves."""
        pairs = self._pairs
        if pairs.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [0, *(k for k, pair in enumerate(map(add, word, word[1:]), 1) if pair not in pairs), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Add words, and the parts that they fall into, to the memo."""
        memo = self._memo
        line = "".join(words)
        points, ends = _points(line), np.cumsum(np.array(list(map(len, words))))
        apart = np.append(self._joined(points[:-1] << 21 | points[1:]) < 0, True)
        apart[ends - 1] = True
        cuts = np.flatnonzero(apart) + 1
        parts = list(map(line.__getitem__, map(slice, [0, *cuts[:-1].tolist()], cuts.tolist())))
        new = sorted(set(parts).difference(memo.rows), key=len, reverse=True)
        for start in range(0, len(new), SIDE_BY_SIDE):
            some = new[start:start + SIDE_BY_SIDE]
            long = [part for part in some if len(part) > LONG]
            found = [*map(self._forward, long, self._own(long)), *self._side_by_side(some[len(long):])]
            scores, packed, losses = zip(*found)
            memo.add(some, scores, losses, np.array(list(map(len, packed))) // 4, np.frombuffer(b"".join(packed), np.int32))
        # Put together the words of several parts.
        last = np.searchsorted(cuts, ends) + 1
        counts = np.diff(last, prepend=0)
        several = np.flatnonzero(counts > 1)
        if len(several):
            rows = memo.find(parts)[np.repeat(counts > 1, counts)]
            ids, sizes = memo.ids(rows)
            ends = np.cumsum(counts[several])
            starts = ends - counts[several]
            scores = memo.scores[rows].tolist()
            memo.add(list(map(words.__getitem__, several.tolist())),
                     [sum(scores[a:b]) for a, b in zip(starts.tolist(), ends.tolist())],
                     np.minimum.reduceat(memo.losses[rows], starts), np.add.reduceat(sizes, starts), ids)

    def _side_by_side(self, parts: list[str]) -> Iterator[tuple[float, bytes, float]]:
        """As :meth:`_forward`, for many short parts at once, the longest first."""
        if not parts:
            return
        sizes = np.array(list(map(len, parts)))
        width, count = len(parts[0]), len(parts)
        points = _points("".join(part.ljust(width) for part in parts)).reshape(count, width).T
        points = np.where(points == ord(" "), ord(SPACE), np.where(points == ord(SPACE), 0, points))
        reaching = np.searchsorted(-sizes, -np.arange(width + 1), side="right").tolist()
        best, second = np.full((2, width + 1, count), -math.inf)
        taken = np.zeros((width + 1, count), np.int64)
        best[0] = 0.0
        # Of the pieces that end at a character, the longest comes first and the character itself last.
        for start in range(width):
            which = np.arange(reaching[start + 1])
            node = np.zeros(len(which), np.int64)
            for end in range(start + 1, min(start + self._longest, width) + 1):
                if len(which) and which[-1] >= reaching[end]:
                    which = which[:np.searchsorted(which, reaching[end])]
                    node = node[:len(which)]
                node = self._next(node << 21 | points[end - 1][which])
                going = node >= 0
                which, node = which[going], node[going]
                if not len(which):
                    break
                score = best[start][which] + self._node_score[node]
                first = best[end][which]
                second[end][which] = np.maximum(second[end][which], np.minimum(first, score))
                better = score > first
                at = which[better]
                best[end][at], taken[end][at] = score[better], node[better]
        total = best[sizes, np.arange(count)]
        ids, loss = np.full((count, width), -1, np.int32), np.full(count, math.inf)
        which = np.flatnonzero(total > -math.inf)
        at = sizes[which]
        while len(which):
            node = taken[at, which]
            ids[which, at - 1] = self._node_id[node]
            loss[which] = np.minimum(loss[which], best[at, which] - second[at, which])
            at = at - self._node_size[node]
            which, at = which[at > 0], at[at > 0]
        ends = np.cumsum((ids >= 0).sum(axis=1) * 4).tolist()
        packed = ids[ids >= 0].tobytes()
        for part, score, lost, start, end, own in zip(parts, total.tolist(), loss.tolist(), [0, *ends], ends, self._own(parts)):
            if start == end:  # a character without a piece
                yield self._forward(part, own)
                continue
            found = packed[start:end]
            if own and own != found and self._stands_for(own, part):
                found, lost = own, 0.0
            yield score, found, lost

    def _forward(self, part: str, own: bytes) -> tuple[float, bytes, float]:
        """The best score, the packed ids, and what the second best path loses, by the forward pass alone.

        ``own``, the model's segmentation, takes the best path's place.
        """
        shown = part.replace(" ", SPACE)
        if SPACE in part or not self._single.issuperset(shown):
            paths = self._part(part)
            return paths[0][0], _packed(paths[0][1]), paths[0][0] - paths[1][0] if len(paths) > 1 else math.inf
        best, taken = [0.0], [None]
        first = second = -math.inf
        # Of the pieces that end at a character, the longest comes first and the character itself last.
        for _, arc in self._arcs.iter(shown):
            length, score, _ = arc
            score += best[-length]
            if score > first:
                first, second, chosen = score, first, arc
            elif score > second:
                second = score
            if length == 1:
                best.append(first)
                taken.append((chosen, first - second))
                first = second = -math.inf
        ids, loss, at = [], math.inf, len(part)
        while at:
            (length, _, piece), lost = taken[at]
            if lost < loss:
                loss = lost
            ids.append(piece)
            at -= length
        packed = _packed(reversed(ids))
        if own and own != packed and self._stands_for(own, part):
            packed, loss = own, 0.0
        return best[-1], packed, loss

    def _known_paths(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """As :meth:`word`; the words that lose least come up in many texts."""
        paths = self._paths.get(word)
        if paths is None:
            paths = self.word(word)
            if len(word) <= 64:
                if len(self._paths) >= MEMO_PATHS:
                    self._paths.clear()
                self._paths[word] = paths
        return paths

    def word(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """Up to N segmentations of one word, best first."""
        parts = [self._part(part) for part in self._cut(word)]
        if len(parts) == 1:
            return parts[0]
        total = sum(p[0][0] for p in parts)
        losing = nsmallest(self.n_best - 1, ((p[0][0] - p[1][0], k) for k, p in enumerate(parts) if len(p) > 1))
        found = []
        for loss, chosen in self._choices({k: parts[k] for _, k in losing}):
            found.append((total - loss, tuple(itertools.chain.from_iterable(
                p[chosen.get(k, 0)][1] for k, p in enumerate(parts)))))
        return found

    def _choices(self, paths: dict[int, list[tuple[float, tuple[int, ...]]]]) -> list[tuple[float, dict[int, int]]]:
        """The N combinations of these paths that lose least: the loss, and which path to take at each place."""
        return [(loss, dict(zip(paths, pick))) for loss, pick in nsmallest(self.n_best, (
            (sum(p[0][0] - p[c][0] for p, c in zip(paths.values(), pick)), pick)
            for pick in itertools.product(*(range(len(p)) for p in paths.values()))))]

    def _part(self, part: str) -> list[tuple[float, tuple[int, ...]]]:
        """Up to N segmentations of a part that no piece leaves, led by the model's own."""
        found = self._search(part)
        packed = self._memo.packed(part) or self._own([part])[0]
        own = tuple(array("I", packed))
        if not own or own == found[0][1] or not self._stands_for(packed, part):
            return found
        return [(found[0][0], own), *(path for path in found if path[1] != own)][:self.n_best]

    def _stands_for(self, packed: bytes, part: str) -> bool:
        return b"".join(map(self._shown.__getitem__, array("I", packed))) == part.encode()

    def _own(self, parts: list[str]) -> list[bytes]:
        """The model's segmentation of each part, packed; nothing unless it is to lead."""
        if not self._encode:
            return [b""] * len(parts)
        found = []
        for start in range(0, len(parts), ENCODED_AT_ONCE):
            some = parts[start:start + ENCODED_AT_ONCE]
            ids = np.array(self._encode(self._guard + self._guard.join(some)), np.int32)
            guards = np.flatnonzero(ids == self._guard_id)
            if len(guards) == len(some):
                packed = ids.tobytes()
                found += map(packed.__getitem__, map(slice, (guards * 4 + 12).tolist(), [*(guards[1:] * 4).tolist(), None]))
            else:  # some part holds such a character itself
                found += map(self._own_alone, some)
        return found

    def _own_alone(self, part: str) -> bytes:
        ids = self._encode(self._guard + part)
        return _packed(ids[ids.index(self._guard_id) + 3:])

    def _search(self, part: str) -> list[tuple[float, tuple[int, ...]]]:
        shown, table, longest = part.replace(" ", SPACE), self._score, self._longest
        literal = SPACE in part
        arcs: list[list[tuple[float, int, float, object]]] = [[]]
        best = [0.0]
        for end in range(1, len(part) + 1):
            into = []
            for start in range(end - longest if end > longest else 0, end):
                found = table.get(shown[start:end])
                if found and not (literal and SPACE in part[start:end]):
                    into.append((best[start] + found[0], start, found[0], found[1]))
            if not into or into[-1][1] != end - 1:
                ids = tuple(self._byte[b] for b in part[end - 1].encode())
                score = self._byte_score * len(ids)
                into.append((best[end - 1] + score, end - 1, score, ids))
            if len(into) > 1:
                into.sort(key=_first, reverse=True)
            arcs.append(into)
            best.append(into[0][0])
        # A queue entry stands for the path that takes one certain arc into ``at`` and
        # then the best arcs back to the start; its score is exact.  Taking it offers the
        # next worse arc at every position it passes.  Only as many entries as are
        # still wanted stay queued.
        done, order, queue = [], 0, [(-best[-1], 0, len(part), 0, 0.0, None)]
        while queue and len(done) < self.n_best:
            _, _, at, rank, behind, path = queue.pop(0)
            while at:
                into = arcs[at]
                if rank + 1 < len(into):
                    order += 1
                    queue.append((-into[rank + 1][0] - behind, order, at, rank + 1, behind, path))
                _, at, score, piece = into[rank]
                behind, path, rank = behind + score, (piece, path), 0
            ids = []
            while path:
                piece, path = path
                if isinstance(piece, tuple):
                    ids += piece
                else:
                    ids.append(piece)
            done.append((behind, tuple(ids)))
            queue.sort()
            del queue[self.n_best - len(done):]
        return done

    def paths(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """Up to N segmentations (score, packed ids) of each whole text, best first."""
        # A word is a run of spaces and what follows up to the next; every text gets a space in front.
        spaced = [b" " + text.encode() for text in texts if text]
        if not spaced:
            return [[(0.0, b"")] for _ in texts]
        line = b"".join(spaced)
        space = np.frombuffer(line, np.uint8) == ord(" ")
        first = np.cumsum([0, *map(len, spaced)])
        begins = space & ~np.append(False, space[:-1])
        begins[first[:-1]] = True
        starts = np.append(np.flatnonzero(begins), len(line))
        distinct = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                         [None, pa.py_buffer(starts), pa.py_buffer(line)]).dictionary_encode()
        words, places = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy()
        memo = self._memo
        memo.make_room()
        new = [word for word in words if word not in memo.rows]
        if new:
            self._learn(new)
        rows = memo.find(words)[places]
        ids, sizes = memo.ids(rows)
        packed, ends = ids.tobytes(), np.append(0, np.cumsum(sizes * 4))
        scores, losses = memo.scores[rows], memo.losses[rows]
        bounds = iter(np.searchsorted(starts, first).tolist())
        found, end = [], next(bounds)
        for text in texts:
            if not text:
                found.append([(0.0, b"")])
                continue
            start, end = end, next(bounds)
            total, rest, paths = sum(scores[start:end].tolist()), losses[start:end], {}
            for _ in range(min(self.n_best - 1, end - start)):
                k = int(rest.argmin())
                if rest[k] == math.inf:
                    break
                rest[k] = math.inf
                paths[start + k] = self._known_paths(words[places[start + k]])
            # All N paths are the best one with a few words' ids replaced.
            out = []
            for loss, chosen in self._choices(paths):
                pieces, at = [], ends[start]
                for k in sorted(chosen):
                    if chosen[k]:
                        pieces += packed[at:ends[k]], _packed(paths[k][chosen[k]][1])
                        at = ends[k + 1]
                out.append((total - loss, b"".join([*pieces, packed[at:ends[end]]])))
            found.append(out)
        return found

    def encode(self, text: str) -> list[tuple[float, list[int]]]:
        """Up to N segmentations (score, ids) of the whole text, best first."""
        return [(score, array("I", ids).tolist()) for score, ids in self.paths([text])[0]]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self._shown.__getitem__, ids)).decode(errors="replace")[1:]


def _offsets(sizes: Iterable[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def encode_nbest(docs: DataFrame, model: bytes, n_best: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """The model's own segmentation of every text and the next best, N in all, and whether the first decodes to the text.

    Returns ``id_col``, ``round_trip`` and ``nbest``: an array, best first, of
    ``score``, ``n_pieces``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) and ``ids`` (null unless ``with_ids``).  A null text is
    empty: one segmentation without pieces.  Rows are independent of each other.
    """
    # A worker process keeps its copy of a broadcast value, and in it the words found so far, from one task to the next.
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def rows(ids: list, exact: list[bool], found: list[list[tuple[float, bytes]]]) -> pa.RecordBatch:
        scores, packed = zip(*(path for paths in found for path in paths))
        sizes = np.array([len(p) // 4 for p in packed])
        numbers = pa.array(np.frombuffer(b"".join(packed), np.int32))
        pieces = pa.ListArray.from_arrays(_offsets(sizes), numbers) if with_ids else pa.nulls(len(sizes), pa.list_(pa.int32()))
        paths = pa.StructArray.from_arrays([pa.array(scores), pa.array(sizes), pa.array(map(zlib.crc32, packed), pa.int64()), pieces],
                                           ["score", "n_pieces", "ids_crc32", "ids"])
        nbest = pa.ListArray.from_arrays(_offsets([len(p) for p in found]), paths)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(exact), nbest], ["id", "round_trip", "nbest"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "lattice" not in kept:
            kept["lattice"] = PieceLattice(kept["model"], n_best, model_first=True)
        lattice = kept["lattice"]

        def segmented(ids: list, texts: list[str]) -> pa.RecordBatch:
            found = lattice.paths(texts)
            return rows(ids, [lattice.decode(array("I", paths[0][1])) == text for text, paths in zip(texts, found)], found)

        ids, texts, held = [], [], 0
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1)):
                ids.append(number.as_py())
                texts.append(value.as_py() or "")
                held += len(texts[-1])
                if len(ids) >= BLOCK_ROWS or held >= BLOCK_CHARS:
                    yield segmented(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield segmented(ids, texts)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(segment, "id long, round_trip boolean, nbest array<struct<score double, n_pieces long, "
                                      "ids_crc32 long, ids array<int>>>").withColumnRenamed("id", id_col)
