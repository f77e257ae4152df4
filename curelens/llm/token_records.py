"""Token ids as length-delimited binary records with an offset index.

A record is framed as in TFRecord files: the payload's length (8 bytes), the masked checksum
of these, the payload, and its masked checksum.  The payload holds a document's ids as
little-endian unsigned integers of two bytes, or four for vocabularies of over 65,536 ids.
The index is a Parquet table with one row for each record, so that readers can fetch records
in any order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from curelens.llm.checksums import masked_checksums
from curelens.llm.rows import map_rows

CHARS_AT_ONCE = 1 << 22
BYTES_AT_ONCE = 1 << 22
#: Bounds the memory for words whose ids are kept, to about 200 MB.
WORDS_KEPT = 1_000_000
#: Latin letters, then ASCII punctuation but no apostrophe; byte-level tokenizers cut between the two.
PLAIN = re.compile(r"(?<= )([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*)(?= )")


class Encoder:
    """Encodes whole texts, each distinct word once.

    A byte-level tokenizer never joins a space to the word before it, so the ids of a text are
    those of its words, each with the space in front.  Texts with other white space before a
    space or with one of the tokenizer's added tokens, such as an end mark, and all texts of
    other kinds of tokenizers, are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self.tokenizer.to_str())
        before = setup["pre_tokenizer"] or {}
        self.by_word = (setup["normalizer"] is None and setup["post_processor"] is None and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space", True))
        self.added = [token["content"] for token in setup["added_tokens"]]
        self.by_word = self.by_word and not any(" " in token for token in self.added)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.token_bytes = np.array([len(name) for name in names])
        self.words: dict[str, bytes | None] = {}
        self.tail = lru_cache(10_000)(self._whole)
        #: Splits nothing, which is right for plain words if no token holds a space after a letter.
        #: (Tokens may hold spaces after no-break spaces, written as two characters here.)
        self.unsplit = None
        if self.by_word and not any("Ġ" in name.replace("Âł", "").lstrip("Ġ") for name in names):
            self.unsplit = Tokenizer.from_file(path)
            self.unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words, those of letters and punctuation in two parts."""
        new = {word for word in words if word and not word[-1].isspace()}
        self.words.update(dict.fromkeys(words.difference(new)))
        if self.unsplit:
            plain = PLAIN.findall(f" {' '.join(new)} ")
            self._learn_joined(self.unsplit, list({letters for letters, _ in plain}.difference(self.words)), 100)
            self.words.update([(letters + marks, self.words[letters] + self.tail(marks)) for letters, marks in plain if marks])
            new = new.difference(self.words)
        self._learn_joined(self.tokenizer, list(new), 10_000)

    def _learn_joined(self, tokenizer, words: list[str], at_once: int) -> None:
        """Encode words in texts of ``at_once`` words and cut the ids where the words begin."""
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            texts = [" " + " ".join(part[i:i + at_once]) for i in range(0, len(part), at_once)]
            encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(text.ids, self.dtype) for text in encoded])
            ends = np.cumsum(self.token_bytes[ids])
            begins = np.flatnonzero(np.frombuffer("".join(texts).encode(), np.uint8) == 32)
            cuts = (np.append(np.searchsorted(ends, begins, "right"), len(ids)) * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            self.words.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed integers of ``dtype``."""
        if not self.by_word:
            return [self._whole(text) for text in texts]
        firsts, rests = [], []
        for text in texts:
            first, space, rest = text.partition(" ")
            whole = any(token in text for token in self.added) or space and (not first or first[-1].isspace())
            firsts.append(text if whole else first)
            rests.append(rest if space and not whole else None)
        # Arrow numbers the distinct words and later joins their ids, so Python sees each word once.
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        numbered = split.flatten().dictionary_encode()
        ids = self._ids(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()).take(numbered.indices)
        lengths = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        ends = np.cumsum(lengths)
        missing = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False)) if ids.null_count else np.empty(0, int)
        # Texts with a word that cannot be encoded apart from its neighbours.
        for i in set(np.searchsorted(ends, missing, "right").tolist()):
            firsts[i], rests[i] = texts[i], None
        if not len(ids):
            return list(map(self._whole, firsts))
        _, offsets, data = ids.buffers()
        places = np.frombuffer(offsets, np.int64)[ids.offset:]
        data = memoryview(data or b"")
        spans = zip(firsts, rests, places[ends - lengths].tolist(), places[ends].tolist())
        return [self._whole(first) + (b"" if rest is None else data[a:b]) for first, rest, a, b in spans]

    def _ids(self, words: list[str]) -> pa.Array:
        """The ids of distinct words, null for those that cannot be encoded apart."""
        if len(self.words) > WORDS_KEPT:  # the words at hand include the most frequent ones
            self.words = {word: self.words[word] for word in words if word in self.words}
        self._learn(set(words).difference(self.words))
        return pa.array(list(map(self.words.__getitem__, words)), pa.large_binary())


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, so its words are kept from task to task."""
    return Encoder(path)


def _batches(values: Iterator[tuple]) -> Iterator[list[tuple]]:
    held, chars = [], 0
    for value in values:
        held.append(value)
        chars += len(value[1] or "")
        if chars > CHARS_AT_ONCE or len(held) >= 10_000:
            yield held
            held, chars = [], 0
    if held:
        yield held


INDEX = "part int, file string, doc_id bigint, offset bigint, n_tokens bigint, id_bytes int"


def write_records(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into record files in ``doc_id`` order.

    ``folder`` must be new and lie in storage that all executors share.  Each task sorts one
    range of ids and writes it to a file of its own; the index, written last, names the files
    that count, so what lost or repeated tasks leave behind is never read.  Null and empty
    texts have only the end id.  Null ids come first; rows that repeat an id each get a record,
    in order of text.  Returns the index.
    """
    spark = documents.sparkSession
    root = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        first = next(values, None)
        if first is None:
            return
        encode, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], encode.dtype).tobytes()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        system, path = fs.FileSystem.from_uri(f"{root}/records")
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}") as out:
            offset = 0
            for held in _batches(_chain(first, values)):
                payloads = [ids + end for ids in encode.encode([text or "" for _, text in held])]
                lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
                for (doc_id, _), payload, size, a, b in zip(held, payloads, lengths, masked_checksums(lengths), masked_checksums(payloads)):
                    out.write(b"".join((size, struct.pack("<I", a), payload, struct.pack("<I", b))))
                    yield part, name, doc_id, offset, len(payload) // encode.dtype.itemsize, encode.dtype.itemsize
                    offset += len(payload) + 16

    ranged = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ranged, rows, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the records hold: one row each, with checksums verified.

    Returns ``doc_id``, ``start`` (ids in all records before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    root = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("part", before.alias("before"))
    count = max(1, files.count())
    placed = index.repartition(count, "part").sortWithinPartitions("part", "offset")

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for part, path, held in _files(values):
            system, base = fs.FileSystem.from_uri(f"{root}/records")
            with system.open_input_stream(f"{base}/{path}") as stream:
                start = place = 0
                for group in _spans(held):
                    frames, payloads, sizes, sums = [], [], [], []
                    for doc_id, offset, _, width in group:
                        if offset != place:
                            raise ValueError(f"the index does not fit {path}")
                        head = stream.read(12)
                        size, check = struct.unpack("<QI", head)
                        payloads.append(stream.read(size))
                        sizes.append(head[:8])
                        sums.append((check, struct.unpack("<I", stream.read(4))[0]))
                        frames.append((doc_id, width))
                        place += size + 16
                    if sums != list(zip(masked_checksums(sizes), masked_checksums(payloads))):
                        raise ValueError(f"damaged record in {path}")
                    for (doc_id, width), payload in zip(frames, payloads):
                        ids = np.frombuffer(payload, f"<u{width}")
                        yield part, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
                        start += len(ids)

    read = map_rows(placed, rows, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(files, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def fetch_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of the records of the wanted ``doc_id`` alone.

    Each record is read at its offset, whatever lies before it, and its checksums are verified.
    Documents without a record are left out; a document with several records has a row for each.
    """
    root = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    index = spark.read.schema(INDEX).parquet(f"{folder}/index").join(wanted.select("doc_id").distinct(), "doc_id")
    placed = index.select("part", "file", "doc_id", "offset", "id_bytes").repartition("file").sortWithinPartitions("file", "offset")

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for _, path, held in _files(values):
            system, base = fs.FileSystem.from_uri(f"{root}/records")
            with system.open_input_file(f"{base}/{path}") as stream:
                for doc_id, offset, width in held:
                    stream.seek(offset)
                    head = stream.read(12)
                    size, check = struct.unpack("<QI", head)
                    if [check] != masked_checksums([head[:8]]):
                        raise ValueError(f"no record at {offset} of {path}")
                    payload = stream.read(size)
                    if [struct.unpack("<I", stream.read(4))[0]] != masked_checksums([payload]):
                        raise ValueError(f"damaged record in {path}")
                    yield doc_id, np.frombuffer(payload, f"<u{width}").tolist()

    return map_rows(placed, rows, "doc_id bigint, ids array<bigint>")


def _files(values: Iterator[tuple]) -> Iterator[tuple[int, str, Iterator[tuple]]]:
    """The index rows of each file in turn."""
    from itertools import groupby

    for (part, name), rows in groupby(values, key=lambda value: value[:2]):
        yield part, name, (row[2:] for row in rows)


def _spans(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Index rows in groups of about ``BYTES_AT_ONCE``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[2] * row[3]
        if size > BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held
