"""Token ids in Arrow files of equal-length sequences."""

from __future__ import annotations

import codecs
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import filesystem, stored, utf8

LENGTH = 2048  # ids of a sequence
ROWS = 256  # sequences of a record batch
CACHED = 300_000  # pieces of text whose ids a task remembers
MANIFEST = "part int, path string, tokens long"
#: What the mask says of an id: padding, an id, the last id of a document.
PAD, ID, END = 0, 1, 2
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")  # an apostrophe may belong to a word
TRIED = [x for x in map(chr, range(0xC0, 0x100)) if WORD.fullmatch(x)] + [f"a{chr(x)}" for x in range(0x21, 0x7F) if WORD.fullmatch(f"a{chr(x)}")]
#: The characters that stand for the 256 bytes in byte-level vocabularies; the line end stays.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = "".join(chr(b if b in _SHOWN or b == 10 else 256 + sum(x not in _SHOWN for x in range(b))) for b in range(256))


class Encoder:
    """Encodes texts between spaces and line ends, which no token crosses, and remembers the pieces.

    A word of plain and accented Latin letters, with or without marks after it,
    needs no Unicode normalisation.  It goes straight to the tokenizer's model
    in lower case, if that gives what the tokenizer itself says of the first
    such words and of every such letter and mark.
    """

    def __init__(self, tokenizer: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.plain: bool | None = None
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}  # letters and marks of such words
        self.end = array("I", [end]).tobytes()

    def _whole(self, pieces: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _plain(self, words: dict[str, tuple[str, str]]) -> dict[str, bytes]:
        """The ids of pieces, each given with its letters and marks."""
        if len(self.parts) > CACHED:
            self.parts = {"": b""}
        tokenize, known = self.tokenizer.model.tokenize, self.parts
        letters, marks = zip(*words.values())
        lower = "\n".join(letters).lower()
        letters = codecs.charmap_decode(lower.encode(), "strict", BYTES)[0].split("\n")
        for part in set(letters).union(marks).difference(known):
            known[part] = array("I", [t.id for t in tokenize(part)]).tobytes()
        return {piece: known[x] + known[mark] for piece, x, mark in zip(words, letters, marks)}

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        words = {p: w.groups() for p in pieces if (w := WORD.fullmatch(p))}
        if self.plain is None and words:
            tried = dict(list(words.items())[:2000]) | {x: WORD.fullmatch(x).groups() for x in TRIED}
            self.plain = self._whole(list(tried)) == list(self._plain(tried).values())
        found = self._plain(words) if self.plain and words else {}
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, self._whole(rest)))
        return found

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids with the end id, as 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        found = self._encode(list(set().union(*split).difference(self.known)))
        if len(self.known) < CACHED:  # frequent pieces come early
            self.known.update(found)
            found = {}
        self.known.update(found)
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces)) + self.end
        for piece in found:
            del self.known[piece]


def _schema(kind: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, LENGTH)), ("mask", pa.list_(pa.uint8(), LENGTH))])


class _Writer:
    """Collects ids and writes them as record batches of whole sequences."""

    def __init__(self, folder: str, kind: pa.DataType):
        self.store, root = filesystem(folder)
        self.store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        self.path, self.kind = f"{folder}/{name}", kind
        self.out = self.store.open_output_stream(f"{root}/{name}", compression=None)
        self.file = pa.ipc.new_file(self.out, _schema(kind))
        self.ids, self.mask, self.held, self.tokens = [], [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        mask = np.full(len(ids), ID, np.uint8)
        mask[-1] = END
        self.ids.append(ids.astype(self.kind.to_pandas_dtype()))
        self.mask.append(mask)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= ROWS * LENGTH:
            self._flush(self.held // LENGTH * LENGTH)

    def _flush(self, size: int) -> None:
        ids, mask = np.concatenate(self.ids), np.concatenate(self.mask)
        self.ids, self.mask, self.held = [ids[size:]], [mask[size:]], max(0, len(ids) - size)
        room = -len(ids[:size]) % LENGTH
        for at in range(0, size, ROWS * LENGTH):
            a, b = (np.pad(x[at:min(at + ROWS * LENGTH, size)], (0, room if at + ROWS * LENGTH >= size else 0)) for x in (ids, mask))
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(a), LENGTH), pa.FixedSizeListArray.from_arrays(pa.array(b), LENGTH)], schema=_schema(self.kind)))

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.file.close()
        self.out.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 1, per_file: int = 32 << 20) -> tuple[DataFrame, DataFrame]:
    """Encode ``docs(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    A file is an Arrow IPC file of record batches with two fixed-size lists of
    ``LENGTH`` values, ``ids`` and ``mask``, so any sequence can be mapped into
    memory and read at once without decoding others.  Documents follow each
    other without gaps; the mask marks the last id of each and the padding at
    the end of a file.  Ids are 16-bit if the vocabulary allows it.

    Returns the files ``(part, path, tokens)`` in order of ``part``, and the
    documents ``(part, place, doc_id)`` with their place in the file.  A null
    text has the end id only.  A null ``doc_id`` comes first; rows that share an
    id are ordered by text.  ``per_file`` is the text a file aims at, in
    characters; files get fresh names and count once the returned table holds
    them, so a task may be run again.
    """
    from tokenizers import Tokenizer

    kind = pa.uint16() if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end + 1) <= 1 << 16 else pa.uint32()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(max(1, -(-size // per_file)), "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, writer, encode, place = TaskContext.get().partitionId(), None, Encoder(tokenizer, end), 0
        names = ["part", "path", "tokens", "place", "doc_id"]
        for batch in batches:
            writer = writer or _Writer(folder, kind)
            texts = [t.decode() for t in utf8(batch, "text")]
            for at in range(0, len(texts), 256):
                for ids in encode(texts[at:at + 256]):
                    writer.add(np.frombuffer(ids, "<u4"))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()),
                                              pa.array(range(place, place + n), pa.int64()), batch.column("doc_id")], names=names)
            place += n
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([writer.path]), pa.array([writer.tokens], pa.int64()),
                                              pa.nulls(1, pa.int64()), pa.nulls(1, batch.column("doc_id").type)], names=names)

    kind_of_id = docs.schema["doc_id"].dataType.simpleString()
    written = stored(ordered.mapInArrow(run, f"{MANIFEST}, place long, doc_id {kind_of_id}"), "token-files")
    return (written.where("path IS NOT NULL").select("part", "path", "tokens"),
            written.where("path IS NULL").select("part", "place", "doc_id"))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The documents of token files: ``(part, place, start, ids)``.

    ``start`` counts the ids of all documents before, over all files; ``ids``
    are little-endian unsigned 32-bit numbers with the end id.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("before", before)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path, start in zip(*(batch.column(c).to_pylist() for c in ("part", "path", "before"))):
                store, inner = filesystem(path)
                place, rest = 0, np.zeros(0, "<u4")
                with store.open_input_file(inner) as source:
                    reader = pa.ipc.open_file(source)
                    for i in range(reader.num_record_batches):
                        ids, mask = (x.flatten().to_numpy() for x in reader.get_batch(i).columns)
                        held = len(rest)
                        ends = held + np.flatnonzero(mask == END) + 1
                        ids = np.concatenate([rest, ids[mask != PAD].astype("<u4")])
                        starts = np.r_[0, ends[:-1]] if len(ends) else ends
                        rest = ids[ends[-1]:] if len(ends) else ids
                        n = len(ends)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), pa.array(start + starts, pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], names=["part", "place", "start", "ids"])
                        place += n
                        start += int(ends[-1]) if n else 0

    return placed.repartition("part").mapInArrow(run, "part int, place long, start long, ids binary")


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local token file, mapped and not copied."""
    reader = pa.ipc.open_file(pa.memory_map(filesystem(path)[1]))
    row = reader.get_batch(number // ROWS)
    at = number % ROWS * LENGTH
    return tuple(x.values.to_numpy(zero_copy_only=True)[at:at + LENGTH] for x in row.columns)


def with_checksums(documents: DataFrame) -> DataFrame:
    """Append ``n_tokens`` and ``ids_crc32`` (unsigned) of ``ids``."""
    return documents.withColumns({"n_tokens": (F.length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})
