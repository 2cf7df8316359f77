"""Token counts and token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.pieces import WHITE, Memory, text_buffer, windows
from mastline.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# How such a tokenizer splits text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# New words given to the library in one line.
LINE = 200

# Where a text may be cut without changing its tokens: beside white space, and between an
# ASCII letter and another printable ASCII character except the apostrophe, which the
# tokenizer's split pattern may join with letters. "<" and "|" may open a special token.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_SIGN &= ~_LETTER
_SIGN[[ord("'"), ord("<"), ord("|"), ord(">")]] = False
CUT = (WHITE[:, None] != WHITE[None, :]) | (_LETTER[:, None] & _SIGN[None, :]) | (_SIGN[:, None] & _LETTER[None, :])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """A tokenizer file whose tokens never cross white space and mark where a word ends.

    Remembers the ids of each distinct piece, as little-endian 32-bit integers. New pieces
    that are plain words go to the library joined into lines, without the normalising and
    splitting that changes nothing in them; their ids are told apart by the word ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(self.library.to_str())
        self.suffix = config["model"].get("end_of_word_suffix")
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        if not self.suffix or steps[0].get("pattern") != {"Regex": SPLIT_PATTERN}:
            raise ValueError("only tokenizers that drop white space and mark word ends are supported")
        self.words = Tokenizer(self.library.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True
        self.memory = Memory(self.encode)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        texts = [p.lower().decode("utf-8") if p.isalpha() else p.decode("utf-8") for p in pieces]
        plain = [i for i, t in enumerate(texts) if t.isalpha() and t == t.lower() and is_normalized("NFC", t)]
        out: list[bytes | None] = [None] * len(texts)
        lines = [plain[at:at + LINE] for at in range(0, len(plain), LINE)]
        joined = [" ".join(map(texts.__getitem__, line)) for line in lines]
        for line, found in zip(lines, self.words.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(line) and ends[-1] == len(ids):
                for i, a, b in zip(line, [0, *ends[:-1].tolist()], ends.tolist()):
                    out[i] = ids[a:b].tobytes()
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(rest, self.library.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per worker."""
    return WordTokenizer(path)


def count_tokens(column: pa.Array, path: str) -> np.ndarray:
    """Token count of every text of an Arrow column; null counts as empty."""
    buf, offsets = text_buffer(column)
    counts = np.zeros(len(column), np.int64)
    for w, starts, ends, text in windows(buf, offsets, CUT, ~WHITE):
        codes, ids = word_tokenizer(path).memory.look_up(w, starts, ends)
        if len(codes):
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            counts += np.bincount(text, lengths[codes], len(column)).astype(np.int64)
    return counts


def add_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Append n_bytes, n_tokens and over_limit for the whole text of every row.

    Only lengths leave the Python workers, and texts never reach them together with other
    columns' values than they need: each Arrow batch is worked through in windows of equal
    bytes, so a very long text is cut at safe boundaries and short ones are joined. Null and
    empty texts have 0 tokens. Special tokens written out in a text count as the tokenizer
    file treats them; none is added. Columns of ``docs`` with one of the new names are replaced.
    """
    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, tokenizer))

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", n_tokens(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > F.lit(limit)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return (add_token_counts(docs, tokenizer_path(WORD_TOKENIZER))
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))
