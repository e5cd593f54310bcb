"""Pack tokenised documents into training sequences beside related ones.

A sequence starts with a seed document; if the seed ends before the window
does, the most similar unused documents by BM25 follow until the window is
full. The document that crosses the window's end is cut there, and its rest
seeds the next sequence, so no token is lost, repeated or padded.

**Sharded index.** Documents are tokenised once, and the counts behind the BM25
weights are taken over all of them. They are then dealt to shards of about
``SHARD_BYTES`` of text by content, so that related documents meet wherever they
stand in the corpus (see ``related``). Each shard is one task: it builds an
inverted index over token ids and retrieves only from it, so nothing has to
agree on which documents are used across shards. What does not fill a last
window is cut into sequences whose lengths are powers of two, which need no
padding either.

Defined results: a null or empty text has no tokens but its end marker, and is
packed like any other; rows that share an id are separate documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.related import TermCounts, arrays, count_terms, deal_related
from keycube.llm.staging import send_few_texts, stage

# Text per shard, which one task holds in memory and indexes.
SHARD_BYTES = 4 << 20
# Words whose tokens a task remembers.
CACHED_WORDS = 400_000
# Letters that normal forms and lower case leave as they are, and marks that may
# follow a word of them.
_CASED, _MARKS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", ".,"
_LETTERS = _CASED + "ß"
_PLAIN = "^[A-Za-zÀ-ÖØ-öø-þ]+[.,]?$"

PIECE_SCHEMA = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, `offset` bigint, ids array<int>")


class WordTokenizer:
    """Token ids of texts, remembering those of frequent words.

    Where a tokenizer drops white space, a text's ids are those of its words in
    a row, and most words of a corpus have been seen before. Where it also
    ignores case and sets marks apart, a plain word is looked up in lower case
    and without its final mark. Known words and their ids lie in arrays, which
    take a fraction of a dictionary's memory and are searched a batch at a time."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        joined, apart = self._encode(["a b.\nC", "a", "b.", "C"])[0], self._encode(["a", "b.", "C"])
        self.by_word = joined == sum(apart, [])
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Plain words need no more than the model, if the steps before it leave them as they are.
        # A letter may have another spelling there, such as one character for each of its bytes.
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in _LETTERS} if split else {}
        whole, cased = self._encode_plain([_LETTERS, _CASED])
        marks = self._encode([*_MARKS])
        self.folds = self._encode([_LETTERS, *(_CASED.upper() + m for m in _MARKS)]) == [whole, *(cased + m for m in marks)]
        # The first known words stay: none, and the marks.
        self.words, self.ids, self.stops = pa.array([""]), np.empty(0, "<u4"), np.zeros(2, np.int64)
        self._learn(pa.array([*_MARKS]), marks)

    @property
    def known(self) -> list[str]:
        """The words whose ids are remembered."""
        return self.words.to_pylist()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        tokenize = self.model.tokenize
        return [[t.id for t in tokenize(w)] for w in " ".join(words).translate(self.spelling).split(" ")] if words else []

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of single words that are not plain. Those of letters, with or
        without a final mark, are encoded in one call and told apart by the
        tokens that end a word (the mark is a word of its own)."""
        found = {}
        some = {w: 1 + (w[-1] in _MARKS) for w in words if self.folds and (w.isalpha() or w[-1] in _MARKS and w[:-1].isalpha())}
        if some:
            ids = self._encode([" ".join(some)])[0]
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == sum(some.values()):
                stops = ends[np.cumsum(list(some.values())) - 1].tolist()
                found = {w: ids[a:b] for w, a, b in zip(some, [0, *stops], stops)}
        rest = [w for w in words if w not in found]
        found |= zip(rest, self._encode(rest))
        return [found[w] for w in words]

    def _learn(self, words: pa.Array, ids: list[list[int]]) -> None:
        """Remember the ids of new words."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), "<u4", sizes.sum())
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, flat])
        self.stops = np.append(self.stops, self.stops[-1] + np.cumsum(sizes))

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in a row, and where those of each word end."""
        sizes = np.diff(self.stops)[places]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.stops[places] - ends[:-1], sizes)], ends

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Where distinct words and their final marks are among the known ones."""
        plain = pc.and_(pc.match_substring_regex(words, _PLAIN), self.folds)
        marks = pc.if_else(plain, pc.utf8_slice_codeunits(words, -1), "")
        stems = pc.if_else(plain, pc.ascii_rtrim(pc.utf8_lower(words), _MARKS), words).dictionary_encode()
        at = pc.index_in(stems.dictionary, self.words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(at < 0)
        if len(self.words) + len(missing) > CACHED_WORDS:  # those in use stay
            used = np.union1d(np.arange(1 + len(_MARKS)), at[at >= 0])
            self.ids, self.stops = self._ids_at(used)
            self.words = self.words.take(pa.array(used))
            at = np.searchsorted(used, at)
        new = stems.dictionary.take(pa.array(missing))
        simple = pc.and_(pc.match_substring_regex(new, _PLAIN), self.folds).to_numpy(zero_copy_only=False)
        for chosen, encode in ((simple, self._encode_plain), (~simple, self._encode_words)):
            some = new.filter(pa.array(chosen))
            at[missing[chosen]] = len(self.words) + np.arange(len(some))
            self._learn(some, encode(some.to_pylist()))
        mark = pc.index_in(marks, pa.array([*_MARKS])).fill_null(-1).to_numpy() + 1
        return np.stack([at[stems.indices.to_numpy()], mark], axis=1)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; a null has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            return [np.array(ids, "<u4") for ids in self._encode(texts.to_pylist())]
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found, ends = self._ids_at(self._look_up(words.dictionary)[words.indices.to_numpy()].ravel())
        cuts = ends[2 * np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
        return [found[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text]))[0]


@lru_cache(1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One for each Python worker, whose tasks all gain by the words it knows."""
    return WordTokenizer(spec)


class Bm25Index:
    """An inverted index over documents given as arrays of term ids. They are
    the whole corpus unless its ``counts`` are given."""

    def __init__(self, docs: list[np.ndarray], counts: TermCounts | None = None):
        counted = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [t for t, _ in counted]
        terms, tf = (np.concatenate(c) for c in zip(*counted))
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        order = np.argsort(terms, kind="stable")
        terms, tf, self.postings = terms[order], tf[order], owner[order]
        size = np.array([len(d) for d in docs])
        held = np.bincount(terms)
        self.starts = np.append(0, np.cumsum(held))
        counts = counts or TermCounts(len(docs), size.mean(), held)
        self.weights = counts.weights(terms, tf, size[self.postings])

    def scores(self, doc: int) -> np.ndarray:
        """Similarity of every document to ``doc``, whose terms are the query."""
        terms = self.terms[doc]
        sizes = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(self.starts[terms] - (ends - sizes), sizes)
        return np.bincount(self.postings[rows], self.weights[rows], len(self.terms))


def pack(docs: list[np.ndarray], window: int, counts: TermCounts | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""
    if not docs:
        return
    index, unused = Bm25Index(docs, counts), np.ones(len(docs), bool)
    left, total = [len(d) for d in docs], sum(len(d) for d in docs)
    sequence, room, offset, ranked, next_seed = 0, 0, 0, iter(()), 0
    doc = None
    while total:
        if not room:
            # Full windows first, then powers of two for what is left over.
            room, offset = window if total >= window else 1 << total.bit_length() - 1, 0
            sequence, ranked = sequence + 1, None
        if doc is None or not left[doc]:
            if offset == 0:
                next_seed += int(np.argmax(unused[next_seed:]))
                doc = next_seed
            else:
                if ranked is None:
                    scores = np.where(unused, index.scores(doc), -1.0)
                    ranked = iter(np.argsort(-scores, kind="stable").tolist())
                doc = next(ranked)
            unused[doc] = False
        length = min(room, left[doc])
        yield doc, len(docs[doc]) - left[doc], length, sequence - 1, offset
        left[doc] -= length
        room, offset, total = room - length, offset + length, total - length


def packed_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, id_col: str = "doc_id",
                     text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: the id, where the piece lies in its document and in
    its sequence, and (unless ``with_ids`` is off) its token ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    n_terms = max(end_id, len(WordTokenizer(spec).ends) - 1) + 1
    dtype = "<u2" if n_terms <= 1 << 16 else "<u4"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.append(ids, end_id).astype(dtype).tobytes() for ids in word_tokenizer(spec).encode_all(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["size"], pa.array(tokens, pa.binary())], ["id", "size", "tokens"])

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("tokens", "ascending")])
        tokens = arrays(shard["tokens"], dtype)
        number = shard["shard"][0].as_py()
        rows = []
        for doc, start, length, sequence, offset in pack(tokens, window, counts):
            ids = tokens[doc][start:start + length]
            rows.append((doc, start, length, zlib.crc32(ids.astype("<u4")), len(tokens[doc]), number << 32 | sequence, offset,
                         ids.astype(np.int32) if with_ids else None))
        columns = list(zip(*rows))
        return pa.table([shard["id"].take(pa.array(columns[0])), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                         pa.array(columns[7], pa.list_(pa.int32()))],
                        names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    send_few_texts(docs)
    id_type = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    tokenised = (docs.select(F.col(id_col).alias("id"), size.alias("size"), F.col(text).alias("text"))
                 .mapInArrow(tokenise, f"id {id_type}, size long, tokens binary"))
    tokenised = stage(tokenised.withColumn("hash", F.xxhash64("id", "tokens")), "tokenised_documents")
    counts = count_terms(tokenised, n_terms, dtype)
    dealt = deal_related(tokenised, counts, dtype, SHARD_BYTES)
    pieces = dealt.groupBy("shard").applyInArrow(pack_shard, f"id {id_type}, {PIECE_SCHEMA}")
    return pieces.withColumnRenamed("id", id_col)
