"""Byte-pair encoding and decoding of whole corpora with a trie of words.

The distinct words of a batch of texts go into a trie.  What byte-pair merging
makes of a prefix is known from its last token alone: that token is the one end
of the prefix which merging keeps apart from the last token of what is before
it.  So a walk down the trie carries one token per depth, finds each prefix once
however many words share it, and reads a word's ids back from its end.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import text_batches
from eventide.llm.words import give_back, slices

#: Words of more letters take a path of their own, without nodes in the trie.
LONGEST = 1 << 10
#: Bytes of text whose words share a trie.
BATCH = 1 << 22
#: Pairs of tokens, and words, that a Python worker remembers.
PAIRS, WORDS = 1_000_000, 500_000
#: From so many words on, one with marks behind it is put together from the two each time.
MARKED = 150_000
#: Marks that a split never joins to letters, and letters that stay letters in lower case.
MARKS = ".,;:!?|#$%&*<>()-"
LETTERS = frozenset(c for c in map(chr, range(65, 256)) if c.isalpha())


class TrieEncoder:
    """Encodes with the vocabulary and merges of a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError(f"{path}: only plain byte-pair merges are supported")
        self.special = [t["content"] for t in spec.get("added_tokens", ())]
        self.ends = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        #: Tokens inside a word, and those that end one, by their letters.
        self.inner = {t: i for t, i in vocab.items() if not (self.ends and t.endswith(self.ends))}
        self.final = {t[: -len(self.ends)]: i for t, i in vocab.items() if t.endswith(self.ends)} if self.ends else self.inner
        self.reach = max(map(len, vocab))
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.letters = {i: [*map(self.inner.get, t)] for t, i in self.inner.items()}
        if self.ends:
            self.letters |= {i: [*map(self.inner.get, t[:-1]), self.final.get(t[-1:])] for t, i in self.final.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        #: A split that drops white space never joins what it parts.
        self.by_word = bool(self.ends)
        self.split = word_pattern(spec) if self.by_word else None
        #: Whether the split always parts a letter from the marks behind it.
        self.parts_marks = bool(self.split) and all(self.split.findall(f"a{m}") == ["a", m] for m in MARKS)
        self.known: dict[str, bytes] = {}

    def _merged(self, ids: list[int]) -> list[int]:
        """What merging makes of a few letters: the lowest rank first, then the leftmost."""
        while len(ids) > 1:
            found = [(self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not found:
                break
            (_, new), at = min(found, key=lambda f: (f[0][0], f[1]))
            ids = [*ids[:at], new, *ids[at + 2 :]]
        return ids

    def _stays(self, before: int, token: int) -> bool:
        """Whether merging leaves ``token`` whole and apart from the token ``before`` (-1: none)."""
        own = [token] if before < 0 else [before, token]
        stays = self._merged([x for t in own for x in self.letters[t]]) == own
        if len(self.apart) < PAIRS:
            self.apart[before, token] = stays
        return stays

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Every distinct word with its ids, in the order of a walk through their trie."""
        root: dict = {}
        for word in words:
            if len(word) > LONGEST:
                yield from self._walk([("", word)])
            elif word:
                insert(root, word)
        yield from self._walk([("", root)])

    def _walk(self, todo: list[tuple[str, dict | str]]) -> Iterator[tuple[str, list[int]]]:
        """Go depth first; ``last[d]`` is the last token of the first ``d`` letters, ``back[d]`` its start."""
        last, back, apart, reach = [-1], [0], self.apart, self.reach

        def ending(word: str, depth: int, tokens: dict[str, int]) -> tuple[int, int]:
            """The only token that can end here; mostly the last one with a letter more, or a later start."""
            least, likely = max(0, depth - reach), max(0, depth - reach, back[depth - 1])
            for starts in (range(likely, depth), range(least, likely)):
                for start in starts:
                    token = tokens.get(word[start:depth])
                    if token is not None:
                        stays = apart.get((last[start], token))
                        if stays or stays is None and self._stays(last[start], token):
                            return token, start
            raise ValueError(f"no token for a letter of {word[:depth][-reach:]!r}")

        def descend(word: str, above: int, depth: int) -> None:
            """Take the states of the depths below ``above`` from the path of ``word``."""
            del last[above + 1 :], back[above + 1 :]
            for d in range(above + 1, depth + 1):
                token, start = ending(word, d, self.inner)
                last.append(token)
                back.append(start)

        while todo:
            path, node = todo.pop()
            if isinstance(node, dict):
                if path:
                    descend(path, len(path) - 1, len(path))
                todo += [(path if isinstance(child, str) else path + letter, child) for letter, child in node.items()]
                continue
            descend(node, len(path), len(node) - 1)
            token, depth = ending(node, len(node), self.final)
            ids = [token]
            while depth:
                ids.append(last[depth])
                depth = back[depth]
            yield node, ids[::-1]

    def _pieces(self, part: str) -> list[str]:
        """The words into which the tokenizer splits a text, in its letters for bytes."""
        if self.split and part.isascii() and part.isprintable():
            return self.split.findall(part.lower())
        if self.tokenizer.normalizer:
            part = self.tokenizer.normalizer.normalize_str(part)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def _marked(self, parts: set[str]) -> dict[str, tuple[str, str]]:
        """The parts that are a word with marks behind it, each with the two."""
        cut = ((p, p.rstrip(MARKS)) for p in parts)
        return {p: (word, p[len(word) :]) for p, word in cut if len(word) < len(p) and word[-1:] in LETTERS}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null and empty texts have none.

        Texts that name a special token go through the tokenizer itself.
        """
        parts: list[list[str] | None] = []
        for text in texts:
            if text and any(s in text for s in self.special):
                parts.append(None)
            elif self.by_word and not any(c in (text or "") for c in "\x1c\x1d\x1e\x1f"):
                parts.append((text or "").split())
            else:
                parts.append([text] if text else [])
        known = self.known
        unknown = {p for own in parts if own for p in own if p not in known}
        marked = self._marked(unknown) if self.parts_marks else {}
        unknown -= marked.keys()
        unknown.update(p for pair in marked.values() for p in pair if p not in known)
        new = {p: self._pieces(p) for p in unknown}
        words = {w for own in new.values() for w in own}
        # A word that stands alone elsewhere, without a mark, is known already.
        ids = {w: known[w] for w in words & known.keys() if w.isascii() and w.isalpha()} if self.by_word else {}
        ids |= {w: np.array(i, "<u4").tobytes() for w, i in self.encode_words(words - ids.keys())}
        for part, words in new.items():
            known[part] = b"".join([ids[w] for w in words])
        for part, (word, marks) in marked.items():
            known[part] = known[word] + known[marks]
        out = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if own is None else b"".join([known[p] for p in own])
            for text, own in zip(texts, parts)
        ]
        if len(known) > MARKED:
            for part in marked:
                del known[part]
        if len(known) > WORDS:
            for part in new:
                del known[part]
        return out

    def table(self) -> list[str]:
        """The string of every id."""
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]


def word_pattern(spec: dict) -> regex.Pattern | None:
    """The pattern of the words of a lower-case text, if the tokenizer splits by one alone."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    lowers = "Lowercase" in [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", ())]
    if lowers and steps[0].get("invert") and steps[0].get("behavior") == "Removed" and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
        return regex.compile(steps[0]["pattern"]["Regex"])
    return None


def insert(root: dict, word: str) -> None:
    """Add a word to a trie whose branches end where only one word is left."""
    node = root
    for i, letter in enumerate(word):
        child = node.get(letter)
        if child is None:
            node[letter] = word
            return
        if isinstance(child, str):
            if child == word:
                return
            node[letter] = {child[i + 1 : i + 2]: child}
            child = node[letter]
        node = child
    node[""] = word


@lru_cache(maxsize=1)
def encoder(path: str) -> TrieEncoder:
    """One encoder for each file and Python worker."""
    return TrieEncoder(path)


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *[len(i) // 4 for i in ids]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode(docs: DataFrame, text: str, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new column ``ids`` (array<int>).

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    Null and empty texts have none, repeated rows are encoded each, and a column
    that is called ``ids`` already is replaced.
    """
    text_batches(docs.sparkSession)

    def find(texts: pa.Array) -> pa.Array:
        own = encoder(tokenizer)
        out = [_lists(own.encode(texts.slice(a, b - a).to_pylist())) for a, b in slices(texts, BATCH)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    # So marked, it runs once a text where several columns are made of the ids.
    once = F.arrow_udf(find, "array<int>").asNondeterministic()
    return docs.withColumn(ids, once(F.col(text).cast("string")))


def decode(encoded: DataFrame, ids: str, tokenizer: str, text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids, as ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Null gives an empty text.  A vocabulary without a decoder gives its tokens
    with a space between them.
    """

    def find(column: pa.Array) -> pa.Array:
        own = encoder(tokenizer).tokenizer
        if own.decoder is None:
            table = encoder(tokenizer).table()
            out = [" ".join([table[i] for i in row.values.to_numpy(zero_copy_only=False).tolist()]) if row.is_valid else "" for row in column]
        else:
            out = own.decode_batch([row or [] for row in column.to_pylist()], skip_special_tokens=False)
        give_back()
        return pa.array(out, pa.string())

    return encoded.withColumn(text, F.arrow_udf(find, "string")(F.col(ids)))


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the ids of every document and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, "text", path).drop("text"), "ids", path)
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
