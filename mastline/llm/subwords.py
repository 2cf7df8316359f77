"""Exact byte-fallback BPE encoding of whole texts by backtracking, and decoding.

The vocabulary file says only which pieces exist and how early each was merged. Instead of
replaying all merges of a text, the encoder walks through it from the left: take the longest
piece that matches (all matches come from one Aho-Corasick pass), keep it if merging the
previous piece and this one afresh gives just these two back, else try the next shorter one.
When none fits, the position is marked as failed, so it's never tried again, and the
encoder steps back by one piece.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.pieces import Memory, expand, slices, text_buffer, windows
from mastline.llm.tokens import tokenizer_path
from mastline.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL = 1  # the type of an ordinary piece in a model file
# What one worker remembers: neighbouring pieces, and distinct pieces of text.
MOST_PAIRS = 150_000
MOST_TEXTS = 200_000


class PieceEncoder:
    """Encodes text with the vocabulary of one SentencePiece BPE model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            raw = file.read()
        self.library = SentencePieceProcessor(model_proto=raw)
        model = sentencepiece_model_pb2.ModelProto.FromString(raw)
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback \
                or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only BPE models with byte fallback and without normalisation are supported")
        self.prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self.pieces = [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = {p for p in self.ids if len(p) == 1}
        if not all(self.letters.issuperset(p) for p in self.ids):
            raise ValueError("a piece holds a character that isn't a piece itself")
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.shorter: dict[int, int] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.memory = Memory(lambda pieces: [np.array(self.encode(p.decode("utf-8")), "<u4").tobytes() for p in pieces],
                             MOST_TEXTS)

    def cuts(self) -> np.ndarray:
        """Byte pairs that stand in no piece: no merge reaches across them. Characters stay whole."""
        cut = np.ones((256, 256), bool)
        cut[:, 128:192] = False
        for piece in self.ids:
            raw = piece.replace(SPACE, " ").encode()
            cut[list(raw[:-1]), list(raw[1:])] = False
        return cut

    def merge(self, text: str) -> list[str]:
        """Merge characters by the vocabulary: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (-1: stand at the start) in an encoding."""
        known = self.pairs.get((left, right))
        if known is None:
            pair = [self.pieces[i] for i in (left, right) if i >= 0]
            known = self.merge("".join(pair)) == pair
            if len(self.pairs) < MOST_PAIRS:
                self.pairs[left, right] = known
        return known

    def next_shorter(self, piece: int) -> int:
        """The longest piece that ``piece`` begins with, without itself; -1 if none."""
        found = self.shorter.get(piece)
        if found is None:
            text = self.pieces[piece]
            found = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.shorter[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are plain; characters without a piece become bytes."""
        text = text.replace(" ", SPACE)
        if self.letters.issuperset(text):
            return self._walk(text)
        ids: list[int] = []
        for known, run in groupby(text, self.letters.__contains__):
            run = "".join(run)
            ids += self._walk(run) if known else [self.bytes[b] for b in run.encode()]
        return ids

    def _walk(self, text: str) -> list[int]:
        if not text:
            return []
        pieces, n = self.pieces, len(text)
        longest = [0] * n
        for end, (size, piece) in self.matches.iter(text):
            longest[end - size + 1] = piece  # ends ascend, so the longest match comes last
        failed = bytearray(n + 1)
        out: list[int] = []
        at, left, piece = 0, -1, longest[0]
        while True:
            end = at + len(pieces[piece])
            if not failed[end] and self.fits(left, piece):
                out.append(piece)
                if end == n:
                    return out
                at, left, piece = end, piece, longest[end]
                continue
            piece = self.next_shorter(piece)
            while piece < 0:
                failed[at] = 1
                piece = out.pop()
                at -= len(pieces[piece])
                left = out[-1] if out else -1
                piece = self.next_shorter(piece)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> tuple[PieceEncoder, np.ndarray]:
    encoder = PieceEncoder(path)
    return encoder, encoder.cuts()


def encode_column(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a text column, one after the other, and how many each text has."""
    encoder, cut = piece_encoder(path)
    column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
    if encoder.prefix:
        prefixed = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string()))
        column = pc.if_else(pc.equal(pc.binary_length(column), 0), column, prefixed)
    buf, offsets = text_buffer(column)
    parts, counts = [], np.zeros(len(column), np.int64)
    for w, starts, ends, text in windows(buf, offsets, cut, np.ones(256, bool)):
        codes, known = encoder.memory.look_up(w, starts, ends)
        ids, sizes = expand(codes, known)
        parts.append(ids)
        counts += np.bincount(text, sizes, len(column)).astype(np.int64)
    return np.concatenate(parts) if parts else np.zeros(0, "<u4"), counts


_SUBWORDS = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def add_subwords(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Append ids (array<int>) and decoded (string) for the whole text of every row.

    Null and empty texts have no ids and decode to an empty string. Columns of ``docs`` named
    ids or decoded are replaced.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def subwords(texts: pa.Array) -> pa.Array:
        library, out = piece_encoder(model)[0].library, []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["t"]), "t", 1 << 21):
            ids, counts = encode_column(part.column(0), model)
            ends = np.concatenate(([0], np.cumsum(counts)))
            decoded = [library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
            out.append(pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"]))
        return pa.concat_arrays(out) if out else pa.array([], _SUBWORDS)

    return (docs.drop("ids", "decoded").withColumn("_s", subwords(F.col(text)))
            .select("*", "_s.ids", "_s.decoded").drop("_s"))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document and returns digests of its ids and its decoded text."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return add_subwords(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join("ids", ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
