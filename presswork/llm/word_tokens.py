"""Token ids and counts for word vocabularies, whose tokens never reach over white space."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.byte_bpe import in_runs
from presswork.llm.common import read_table
from presswork.llm.vocabularies import tokenizer_file
from presswork.workers import map_arrow

# Letters and digits of lower-case Latin-1 text, as the vocabulary's rule has them.
_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
# Its pre-tokens: letters, contractions, single digits, or anything else but white space.
LATIN_PIECES = re.compile(f"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_DIGITS}]"
                          f"|[^{_LETTERS}{_DIGITS}\x20\x09-\x0d]+").findall
NOT_LATIN = re.compile("[^\x00-\x84\x86-\x9f\xa1-\xff]").search
SPACED_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
# Bounds the memory of a worker; what was forgotten is encoded again.
REMEMBERED = 1_000_000


class WordTokenizer:
    """A ``tokenizers`` file applied pre-token by pre-token.

    White space only separates tokens in such a vocabulary, so the tokens of
    a text are those of its words. Texts in Latin-1 letters, which the library's
    normalization only lower-cases, are cut into pre-tokens here, and each
    different one is encoded once. Of other texts, the words that only the
    library can cut are left whole.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer_json)
        rules |= {"truncation": None, "padding": None}
        self.library = Tokenizer.from_str(json.dumps(rules))
        steps = rules["pre_tokenizer"].get("pretokenizers", [])
        # The same merges for pre-tokens that are already normalized and cut.
        self.merges = Tokenizer.from_str(json.dumps(
            rules | {"normalizer": None, "added_tokens": [], "pre_tokenizer": next(
                x for x in steps if x["type"] == "ByteLevel")}))
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        suffix = rules["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.vocabulary_size, bool)
        self.ends_word[[i for token, i in self.merges.get_vocab().items() if token.endswith(suffix)]] = True
        self.ids: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}
        probe = "It's A \n b2\xc9t\xe9!? \xbd"
        if self.encode_many([probe]) != _packed(self._ids(self.library, [probe])):
            raise ValueError("this vocabulary cuts or joins words in another way")

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def needs_library(self, text: str) -> bool:
        """Whether only the library can cut ``text``: it has other letters, or the string of a special token."""
        return not text.isascii() and NOT_LATIN(text) is not None or any(map(text.__contains__, self.special))

    @property
    def vocabulary_size(self) -> int:
        return self.library.get_vocab_size(with_added_tokens=True)

    def cut(self, text: str) -> list[str]:
        """The pre-tokens of ``text`` in order, and whole words where only the library can cut them."""
        if not self.needs_library(text):
            return LATIN_PIECES(text.lower())
        return list(chain.from_iterable(
            [word] if self.needs_library(word) else LATIN_PIECES(word.lower()) for word in SPACED_WORDS(text)))

    def _encode(self, pieces: set[str]) -> Iterator[tuple[list[str], list[bytes]]]:
        """Pieces with their ids, first those to merge, then those for the library."""
        whole = set(filter(self.needs_library, pieces)) if self.needs_library("\n".join(pieces)) else set()
        own = list(pieces - whole)
        # All pre-tokens in one call; a token that ends a word ends a pre-token.
        found = self.merges.encode_batch_fast([own], is_pretokenized=True, add_special_tokens=False)[0].ids
        flat = np.array(found, "<u4")
        yield own, _sliced(flat.tobytes(), 4 * np.flatnonzero(self.ends_word[flat]) + 4)
        yield list(whole), _packed(self._ids(self.library, list(whole)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, put together from those of its pre-tokens, of which only new ones are merged."""
        if any(map("\n".join(words).__contains__, self.special)):
            cut = [self.cut(word) for word in words]
        else:
            cut = [LATIN_PIECES(word.lower()) if word.isascii() or not NOT_LATIN(word) else [word] for word in words]
        known = self.ids
        for pieces, ids in self._encode(set(chain.from_iterable(cut)).difference(known)):
            known.update(zip(pieces, ids, strict=True))
        return [b"".join([known[piece] for piece in pieces]) for pieces in cut]

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Each different word of ``texts`` is looked up once, and Arrow puts the ids in the order of the words.
        """
        # Splits at just the white space that separates words here; the outer ends may give empty words.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        different, known = words.dictionary.to_numpy(zero_copy_only=False).tolist(), self.ids
        if len(known) > REMEMBERED:
            known.clear()
        new = [word for word in different if word not in known]
        known.update(zip(new, self._encode_words(new), strict=True))
        ids = pa.array([known[word] for word in different], pa.large_binary()).take(words.indices)
        ends = np.cumsum(np.append(0, pc.binary_length(ids)))[split.offsets]
        return _sliced(b"".join(ids.buffers()[2:]), ends[1:])

    @cached_property
    def single(self) -> dict[str, int]:
        """Latin-1 pre-tokens proven to be one token, by encoding every vocabulary entry alone."""
        entries = self.library.decode_batch([[i] for i in range(self.library.get_vocab_size(with_added_tokens=False))])
        entries = [e for e in {e.removesuffix("</w>").strip() for e in entries}
                   if e and not self.needs_library(e) and LATIN_PIECES(e) == [e] and e == e.lower()]
        return {e: 1 for e, ids in zip(entries, self._ids(self.library, entries)) if len(ids) == 1}

    def count_many(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text: proven pre-tokens count directly, only the others are merged."""
        cut, known = [self.cut(text) for text in texts], self.counts
        used = set().union(*cut)
        new = used.difference(known)
        if not known or len(known) + len(new) > REMEMBERED:
            known.clear()
            known.update(self.single)
            new = used.difference(known)
        for pieces, ids in self._encode(new):
            known.update(zip(pieces, (len(x) // 4 for x in ids), strict=True))
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


def _sliced(flat: bytes, ends: np.ndarray) -> list[bytes]:
    """``flat`` cut at ``ends``, the last of which is its own end."""
    ends = ends.tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def _packed(found: list[list[int]]) -> list[bytes]:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    return _sliced(np.fromiter(chain.from_iterable(found), "<u4").tobytes(), np.cumsum([4 * len(ids) for ids in found]))


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_json: bytes) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return WordTokenizer(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: bytes, limit: int = 2048) -> DataFrame:
    """Number of tokens of every whole text, and whether it exceeds ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL
    text counts as empty: no bytes, no tokens. Rows are kept as they come,
    repeated ones and ones without a doc_id too. No shuffle takes place.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json)
        for batch in batches:
            counts = [n for texts in in_runs(batch.column(2).to_pylist()) for n in tokenizer.count_many(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"))
    return (map_arrow(texts, work, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents`` under the 49k word vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
