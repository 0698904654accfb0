"""Sampled SentencePiece segmentations by forward filtering and backward sampling."""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import utf8, with_arrow_columns

SPACE = "▁"
UNIT = re.compile(r"\n| *[^ \n]+| +")  # spaces and the word after them: no piece goes on beyond, and none has a line end
BYTE_LOG = -20.0  # log weight of a byte piece, so bytes serve only what no piece covers
CACHED = 50_000  # units whose lattices a task remembers
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but seed and step."""
    x = seed + np.uint64((step + 1) * int(_MIX[2]) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class PieceSampler:
    """The piece lattice of a model file, with weights for sampling.

    The model ranks its pieces; the weight of rank r is 1 / (r + 10), the usual
    shape of word frequencies, raised to ``sharpness``.  A higher ``sharpness``
    brings the likeliest segmentation more often.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, int] = {}
        self.bytes = [0] * 256
        self.texts: list[bytes] = []
        self.logs = np.zeros(model.vocab_size())
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            self.texts.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
                self.logs[i] = BYTE_LOG
            elif self.texts[i]:
                self.pieces[piece.replace(SPACE, " ")] = i
                self.logs[i] = -sharpness * np.log(10 - model.get_score(i))
        # The pieces as a tree of characters: steps from a state and a character to the next state.
        self.longest = max(map(len, self.pieces))
        begun = {"": 0}
        for piece in self.pieces:
            for n in range(1, len(piece) + 1):
                begun.setdefault(piece[:n], len(begun))
        steps = sorted((begun[p[:-1]] << 21 | ord(p[-1]) + 1, state) for p, state in begun.items() if p)
        self.steps, self.states = np.array(steps, np.int64).T.copy()
        self.piece_at = np.array([self.pieces.get(p, -1) for p in begun], np.int64)
        # A unit is known by its last node.  Nodes are numbered on; each has an edge for
        # every piece that ends there, with the node where the piece begins (-1: the unit's start).
        self.units: dict[str, int] = {}
        self.nodes = self.edges = 0
        self.cumulated, self.edge, self.source = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.begin = np.zeros(0, np.int32)  # of each node, its first edge

    def _add(self, units: list[str]) -> None:
        """Filter forwards: store how likely each piece that ends at a node is."""
        sizes = np.array([len(u) + 1 for u in units])
        at = int(sizes.sum())  # each unit has the place before its first character, and one for each character
        character = np.delete(np.arange(at), np.cumsum(sizes) - sizes)
        code = np.zeros(at + 1, np.int64)  # 0 after the end of a unit, where no piece goes on
        code[character - 1] = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32) + 1
        ends, starts, found = [character], [character - 1], [-code[character - 1]]
        start, state = character - 1, np.zeros(len(character), np.int64)
        for n in range(self.longest):
            key = state << 21 | code[start + n]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[step] == key
            start, state = start[on], self.states[step[on]]
            piece = self.piece_at[state]
            own = piece >= 0
            ends.append(start[own] + n + 1)
            starts.append(start[own])
            found.append(piece[own])
        end, start, piece = (np.concatenate(x) for x in (ends, starts, found))
        order = np.argsort(end, kind="stable")
        end, start, piece = end[order], start[order], piece[order]
        origin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        raw = np.where(piece < 0, -1 - piece, 0)
        log = np.where(piece < 0, BYTE_LOG * (1 + (raw > 0x7F) + (raw > 0x7FF) + (raw > 0xFFFF)), self.logs[np.maximum(piece, 0)])
        total = np.zeros(at)
        level = end - origin[end]
        order = np.argsort(level.astype(np.int16) if len(level) and level.max() < 1 << 15 else level, kind="stable")
        weight = np.empty(len(end))
        for own in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            w = total[start[own]] + log[own]
            first = np.flatnonzero(np.r_[True, np.diff(end[own]) > 0])
            top = np.maximum.reduceat(w, first)
            mass = np.add.reduceat(np.exp(w - np.repeat(top, np.diff(np.r_[first, len(w)]))), first)
            total[end[own][first]] = top + np.log(mass)
            weight[own] = w
        node = self.nodes + end - 1 - np.repeat(np.arange(len(units)), sizes)[end]
        last = np.r_[np.diff(node) > 0, True]
        share = np.cumsum(np.exp(weight - total[end]))
        share = np.where(last, node + 1.0, np.clip(self.nodes + share, node, node + 1.0))
        used = self.edges + len(node)
        if used > len(self.edge):
            self.cumulated, self.edge, self.source = (np.concatenate([x[:self.edges], np.zeros(used, x.dtype)]) for x in (self.cumulated, self.edge, self.source))
        self.cumulated[self.edges:used], self.edge[self.edges:used] = share, piece
        begin = np.flatnonzero(np.r_[True, last[:-1]]) + self.edges
        self.begin = np.concatenate([self.begin[:self.nodes], begin.astype(np.int32)])
        first = start == origin[start]
        self.source[self.edges:used] = np.where(first, -1, self.nodes + start - 1 - np.repeat(np.arange(len(units)), sizes)[start])
        self.nodes, self.edges = int(node[-1]) + 1, used
        self.units.update(zip(units, (int(self.nodes - at + len(units)) + np.cumsum(sizes - 1) - 1).tolist()))

    def encode(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """One sampled segmentation per text; the same seed and text give the same one."""
        split = [UNIT.findall(t) for t in texts]
        flat = list(chain.from_iterable(split))
        kept, nodes, edges = 0, self.nodes, self.edges
        if len(self.units) < CACHED:  # the most frequent units come first and stay
            new = [u for u, _ in Counter(flat).most_common() if u not in self.units]
        else:
            new = list(set(flat).difference(self.units))
        at = size = 0
        for i, unit in enumerate(new, 1):
            size += len(unit) + 1
            if size > 1 << 17 or i == len(new):
                stays = len(self.units) < CACHED
                self._add(new[at:i])
                if stays:
                    kept, nodes, edges = i, self.nodes, self.edges
                at, size = i, 0
        last = list(map(self.units.__getitem__, flat))
        cumulated, edge, source = self.cumulated[:self.edges], self.edge, self.source
        counts = [len(u) for u in split]
        row = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) if len(row) else row
        seed = np.array([s & (2**64 - 1) for s in seeds], np.uint64)[row] ^ (place.astype(np.uint64) * _MIX[1])
        node, unit = np.array(last, np.int64), np.arange(len(row))
        found, owners, step = [], [], 0
        while len(unit):
            at, drawn = self.begin[node], node + np.minimum(_uniform(seed, step), 1 - 2.0 ** -30)
            beyond = np.flatnonzero(cumulated[at] <= drawn)
            while len(beyond):
                at[beyond] += 1
                beyond = beyond[cumulated[at[beyond]] <= drawn[beyond]]
            found.append(edge[at])
            owners.append(unit)
            node = source[at]
            on = node >= 0
            node, unit, seed = node[on], unit[on], seed[on]
            step += 1
        for u in new[kept:]:  # these serve these texts only
            del self.units[u]
        self.nodes, self.edges = nodes, edges
        if not found:
            return [np.zeros(0, np.int32) for _ in texts]
        # Pieces were drawn from the last to the first of each unit.
        drawn = np.bincount(np.concatenate(owners), minlength=len(row))
        after = np.cumsum(drawn)
        ids = np.empty(after[-1], np.int64)
        for step, (own, pieces) in enumerate(zip(owners, found)):
            ids[after[own] - 1 - step] = pieces
        sizes = np.bincount(row, drawn, len(texts)).astype(np.int64)
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            raw = [self.bytes_of(-1 - i) for i in ids[spelled].tolist()]
            widths = np.ones(len(ids), np.int64)
            widths[spelled] = [len(x) for x in raw]
            sizes = np.add.reduceat(np.r_[widths, 0], np.minimum(np.cumsum(sizes) - sizes, len(ids))) * (sizes > 0)
            wide = np.repeat(ids, widths)
            wide[wide < 0] = [i for x in raw for i in x]
            ids = wide
        return np.split(ids.astype(np.int32), np.cumsum(sizes)[:-1])

    def bytes_of(self, code: int) -> list[int]:
        """The byte pieces of a character."""
        return [self.bytes[b] for b in chr(code).encode()]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode()


def sample_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, decoded: str | None = None) -> DataFrame:
    """Append ``piece_ids``, a random segmentation of the text into the model's pieces.

    Every way to cut the text into pieces can come up, in proportion to the
    product of its pieces' weights.  The draw depends on ``seed``, ``doc_id``
    and text only, so a rerun gives the same ids however rows are spread.  No
    character is normalised, and none is put before the text: joining the
    pieces gives back the text exactly.  Characters without a piece become byte
    pieces.  Null and empty texts have no pieces.  With ``decoded``, a column
    of that name gets the text that the pieces spell; it may be ``text``
    itself.  Columns that already have these names are replaced.
    """

    def start():
        sampler = PieceSampler(model_file, sharpness)

        def columns(batch):
            ids = sampler.encode([t.decode() for t in utf8(batch, "text")], batch.column("_seed").to_pylist())
            return [ids] if decoded is None else [ids, [sampler.decode(x.tolist()) for x in ids]]

        return columns

    seeded = docs.withColumn("_seed", F.xxhash64(F.lit(seed), "doc_id", "text"))
    schema = "piece_ids array<int>" + (f", {decoded} string" if decoded else "")
    return with_arrow_columns(seeded, schema, start).drop("_seed")


def decode_pieces(rows: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """Append the text that ``piece_ids`` spell; null ids give an empty text."""

    def start():
        sampler = PieceSampler(model_file)
        return lambda batch: [[sampler.decode(ids or []) for ids in batch.column("piece_ids").to_pylist()]]

    return with_arrow_columns(rows, f"{column} string", start)
