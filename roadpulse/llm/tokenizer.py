"""BPE encoders for single texts, fast enough for whole corpora.

Both give the ids that the tokenizers library gives for the same file, with no
special tokens added around a text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np

#: Words and pieces that an encoder remembers, about 200 bytes each; then it starts afresh.
MAX_KNOWN = 150_000
_END_OF_WORD = "</w>"


def load(path: str):
    """The tokenizer in ``path`` without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes with a byte-level tokenizer whose ids rank its merges.

    Such files can be run by tiktoken, which is several times faster; any other file,
    and texts that tiktoken can't split, are run by the tokenizers library.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        self.tokenizer = load(path)
        settings = json.loads(self.tokenizer.to_str())
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        vocab, merges = settings["model"].get("vocab", {}), settings["model"].get("merges", [])
        size = max([self.tokenizer.get_vocab_size(), *(i + 1 for i in added.values())])
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        ranked = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in merges]
        split = settings["pre_tokenizer"] or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        self.fast = None
        if usual and not settings["normalizer"] and ranked == list(range(256, 256 + len(merges))):
            import tiktoken

            byte_of = {chr(c): b for b, c in _byte_characters().items()}
            ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocab.items() if t not in added}
            self.fast = tiktoken.Encoding("file", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the strings of special tokens give their ids."""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype(self.dtype)
            except ValueError:  # hundreds of thousands of spaces in a row
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


class ForcedBoundaryEncoder:
    """Encodes by fragments between forced boundaries, for tokenizers that mark word ends.

    A merge only ever makes a token of the vocabulary.  So where two neighbouring
    bytes stand side by side in no token, nothing can merge across them: the word is
    certain to be cut there, and both sides can be encoded on their own.  Fragments
    recur, so each is encoded once and remembered.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer, models

        self.tokenizer = load(path)
        settings = json.loads(self.tokenizer.to_str())
        model, split = settings["model"], settings["pre_tokenizer"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _END_OF_WORD or split["type"] != "Sequence":
            raise ValueError(f"{path} is no BPE tokenizer with word ends")
        self.special = [t["content"] for t in settings["added_tokens"]]
        pattern = split["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.characters = _byte_characters()
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        inside = (t.removesuffix(_END_OF_WORD) for t in vocab)
        #: Pairs of bytes that stand side by side in some token.
        self.joined = {pair for t in inside for pair in map(add, t, t[1:])}
        self.last = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=_END_OF_WORD))
        self.inner = Tokenizer(models.BPE(vocab, merges))
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """``word`` (one character a byte) cut at its forced boundaries."""
        pairs = list(map(add, word, word[1:]))
        if self.joined.issuperset(pairs):
            return [word]
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _words(self, piece: str) -> list[str]:
        text = piece.lower() if piece.isascii() else self.tokenizer.normalizer.normalize_str(piece)
        found = [text] if text.isalpha() else self.split(text)
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.characters) for w in found]

    def _learn(self, words: Iterable[str]) -> None:
        cut = {w: self.fragments(w) for w in words}
        encoded = []
        for tokenizer, parts in (
            (self.inner, {f for fs in cut.values() for f in fs[:-1]}),
            (self.last, {fs[-1] for fs in cut.values()}),
        ):
            parts = list(parts)
            ids = tokenizer.encode_batch_fast(parts, add_special_tokens=False) if parts else ()
            encoded.append({p: array("i", e.ids).tobytes() for p, e in zip(parts, ids)})
        inner, last = encoded
        for word, (*first, end) in cut.items():
            self.words[word] = b"".join([*map(inner.__getitem__, first), last[end]]) if first else last[end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; white space only separates words."""
        if len(self.pieces) > MAX_KNOWN or len(self.words) > MAX_KNOWN:
            self.pieces, self.words = {}, {}
        special = [any(s in t for s in self.special) for t in texts]
        cut = [() if s else t.split(" ") for t, s in zip(texts, special)]
        new = {p: self._words(p) for p in set(chain.from_iterable(cut)).difference(self.pieces)}
        self._learn(set(chain.from_iterable(new.values())).difference(self.words))
        for piece, words in new.items():
            self.pieces[piece] = b"".join(map(self.words.__getitem__, words))
        return [
            np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "i4")
            if s
            else np.frombuffer(b"".join(map(self.pieces.__getitem__, ps)), "i4")
            for t, s, ps in zip(texts, special, cut)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, which is how files without a decoder are read."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


# One encoder for each file and Python process; later tasks find it warm.


@lru_cache(2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


@lru_cache(2)
def forced_boundary_encoder(path: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(path)
