"""Token ids of whole texts in compressed binary files, in order of document id.

File format (numbers little-endian): the 8 bytes ``TOKHUF01``; the number of distinct ids possible
(uint32) and the code length of each (uint8); the number of ids in all earlier files (uint64); then
blocks until the end.  A block has four sizes (uint32: bytes of its index, checkpoints, 32-bit
words, ids), then an index (an Arrow record batch stream of document id and number of ids), the bit
offset of every 256th id (uint32) and the coded ids (uint32 words, highest bit first).  Blocks can
be decoded alone, and from any checkpoint."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.encoding import text_encoder
from ledgerloom.llm.files import new_folder, one_task_each, open_file
from ledgerloom.llm.frames import cell_counts, kept, pieces
from ledgerloom.llm.huffman import Codec, code_lengths

MAGIC = b"TOKHUF01"
END_ID = 2


def _encoded(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Blocks (part, n, index, ids) of documents in id order; ids compressed, index an Arrow stream."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        encoder, part = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        for piece in pieces(batches, "text"):
            ids, offsets = encoder(piece["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            index = pa.RecordBatch.from_arrays([piece["id"], pa.array(np.diff(offsets) + 1)], ["id", "n"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_batch(index)
            narrow = ids.astype("<u2").tobytes() + (ids >> 16).astype("u1").tobytes()
            packed = pa.compress(narrow, codec="zstd", asbytes=True)
            out = [pa.array([part], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([sink.getvalue().to_pybytes()]), pa.array([packed])]
            yield pa.RecordBatch.from_arrays(out, ["part", "n", "index", "ids"])

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    return kept(ordered.mapInArrow(encode, "part int, n long, index binary, ids binary"))


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(packed, 3 * n, codec="zstd", asbytes=True)
    return np.frombuffer(raw, "<u2", n).astype(np.uint32) | np.frombuffer(raw, "u1", n, 2 * n).astype(np.uint32) << 16


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, to files in ``folder``; returns (path, ids).

    ``tokenizer_json`` is the content of a byte-level BPE file of the ``tokenizers`` library.  Null and
    empty texts have only the end id.  Rows with a null id come first; rows that repeat an id are all
    written.  Vocabularies of up to 2**18 ids can be stored."""
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    cells = 1 << max(14, (vocabulary - 1).bit_length())
    blocks = _encoded(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), tokenizer_json, end_id)
    counts = cell_counts(blocks.select("n", "ids"), lambda batches: (_unpacked(i, n) for b in batches for n, i in zip(*(c.to_pylist() for c in b.columns))), cells)
    lengths = code_lengths(counts)
    before, total = {}, 0
    for row in sorted(blocks.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        before[row.part], total = total, total + row.n
    shared = docs.sparkSession.sparkContext.broadcast((lengths, before))

    def write(batches):
        lengths, before = shared.value
        codec, out, path, written = None, None, "", 0
        for batch in batches:
            for part, n, index, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    codec, path = Codec(lengths), f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.bin"
                    out = open_file(path, "w")
                    out.write(MAGIC + np.uint32(len(lengths)).tobytes() + lengths.tobytes() + np.uint64(before[part]).tobytes())
                words, checkpoints = codec.encode(_unpacked(packed, n))
                out.write(np.array([len(index), 4 * len(checkpoints), 4 * len(words), n], "<u4").tobytes() + index)
                out.write(checkpoints.astype("<u4").tobytes() + words.astype("<u4").tobytes())
                written += n
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "ids": [written]})

    return kept(blocks.mapInArrow(write, "path string, ids long"))


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every document in ``files`` (path): ``start`` counts the ids before
    it in all files, ``ids`` are little-endian 32-bit numbers."""

    def read(batches):
        for path in (p for b in batches for p in b["path"].to_pylist()):
            with open_file(path, "r") as stream:
                if stream.read(8) != MAGIC:
                    raise ValueError(f"{path} is no token file")
                codec = Codec(np.frombuffer(stream.read(int(np.frombuffer(stream.read(4), "<u4")[0])), np.uint8))
                start = int(np.frombuffer(stream.read(8), "<u8")[0])
                while sizes := stream.read(16):
                    index, points, words, n = np.frombuffer(sizes, "<u4").tolist()
                    docs = pa.ipc.open_stream(stream.read(index)).read_next_batch()
                    points, words = np.frombuffer(stream.read(points), "<u4"), np.frombuffer(stream.read(words), "<u4")
                    ids = codec.decode(words, points, n).astype("<u4")
                    ends = np.cumsum(docs["n"].to_numpy())
                    offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                    column = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays([docs["id"], pa.array(start + ends - docs["n"].to_numpy()), docs["n"], column], [id_col, "start", "n_tokens", "ids"])
                    start += n

    return one_task_each(files.select("path")).mapInArrow(read, f"{id_col} long, start long, n_tokens long, ids binary")


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` written as token files and read back: place, length and checksum of each document's ids."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        written = write_tokens(docs, new_folder(spark, "tokens"), file.read())
    return read_tokens(written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The token files of all ``documents``; the tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
