"""Byte-pair encoding of whole texts, and decoding back.

A word's symbols form a doubly linked list. A priority queue holds the
neighbouring pairs that the vocabulary can merge, lowest merge rank first, then
leftmost. Each merge joins two nodes and queues the two new pairs; entries
whose symbols have changed since they were queued are stale and skipped.
Decoding joins the vocabulary's strings of the ids by one space, as a
vocabulary without a decoder does."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import slices

WORD_ENDS = "word_bpe_49k.json"
ODD_SPACE = regex.compile("[\x1c-\x1f]").search


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it
    prints, else the next free one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in prints else next(free)) for b in range(256)]


class WordBpe:
    """A BPE vocabulary with word ends, from the JSON text of its file. It must
    normalise by NFC and lower case and split by one pattern, as the file
    `WORD_ENDS` does. `remembered` bounds the words whose ids are kept."""

    def __init__(self, spec: str, remembered: int = 500_000):
        spec = json.loads(spec)
        model = spec["model"]
        end, self.remembered = model["end_of_word_suffix"] or "", remembered
        self.ids = ids = dict(model["vocab"])
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        #: The merge rank of two neighbouring ids, and the id that each merge makes.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.made = [ids[a + b] for a, b in merges]
        symbols = byte_symbols()
        self.inner, self.last = [ids[s] for s in symbols], [ids[s + end] for s in symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}")).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        #: The ids of texts without white space.
        self.known: dict[str, tuple[int, ...]] = {}
        self.word = lru_cache(remembered)(self.word)

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of one word."""
        data = word.encode()
        n, rank_of, made = len(data), self.ranks.get, self.made
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        if n == 1:
            return tuple(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        #: The rank of each node with its right neighbour; a queued rank that differs is stale.
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(ids, ids[1:])] + [-1]
        queue = [r * n + i for i, r in enumerate(ranks) if r >= 0]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = made[rank], -1, -1
            after[i] = right = after[gone]
            ranks[i] = -1
            if right >= 0:
                before[right] = i
                if (r := rank_of(ids[i] << 32 | ids[right], -1)) >= 0:
                    ranks[i] = r
                    heapq.heappush(queue, r * n + i)
            if (left := before[i]) >= 0:
                ranks[left] = r = rank_of(ids[left] << 32 | ids[i], -1)
                if r >= 0:
                    heapq.heappush(queue, r * n + left)
        return tuple([x for x in ids if x >= 0])

    def encode(self, text: str) -> list[int]:
        """The ids of a text. The vocabulary's special strings count as such."""
        parts = self.specials(text) if "<|" in text else [text]
        return list(chain.from_iterable([self.special[p]] if p in self.special else self._plain(p) for p in parts if p))

    def _plain(self, text: str) -> Iterator[int]:
        # A capital sigma has one lower-case form here, wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if ODD_SPACE(text):  # str.split takes these for white space, the vocabulary doesn't
            return chain.from_iterable(map(self.word, self.words(text)))
        pieces, known = text.split(), self.known  # no word crosses white space
        if len(known) > self.remembered:
            known.clear()
        for piece in pieces:
            if piece not in known:
                known[piece] = tuple(chain.from_iterable(map(self.word, self.words(piece))))
        return chain.from_iterable(map(known.__getitem__, pieces))

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(spec: str) -> WordBpe:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordBpe(spec)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Adds `ids`, the token ids of the whole text, and, if named, `decoded`,
    the text that the ids give back. A null or empty text has no ids. Columns of
    these names in the input are replaced. `vocabulary` is the path of a file
    that Spark can read; its size does not depend on the documents."""
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(spark.read.text(vocabulary, wholetext=True).first()[0])
    docs = docs.drop(ids, *[decoded] if decoded else [])
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]
                          + ([T.StructField(decoded, T.StringType())] if decoded else []))
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        for batch in slices(batches, 256):
            found = [bpe.encode(t or "") for t in batch.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            flat = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
            out = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if decoded:
                out.append(pa.array([bpe.decode(x) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return docs.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the text
    decoded from them, to compare two encodings without moving them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_ENDS)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encode_texts(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
