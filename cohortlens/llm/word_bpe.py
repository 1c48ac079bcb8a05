"""Token ids of whole texts from a word-level BPE file of the `tokenizers` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
_TOGETHER = 1000
REMEMBERED = 500_000
# Printable Latin and Cyrillic characters. Each is normalised by itself, whatever stands beside it.
_PLAIN = "!-~\u00a1-\u012f\u0131-\u02ff\u0400-\u0481\u048a-\u052f"
_plain_word = regex.compile(f"[{_PLAIN}]+").fullmatch

# What each UTF-16 unit is to the vocabulary's own rule for cutting a normalised word into parts, and its lower case.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND, _LOWER = np.full(1 << 16, _OTHER, np.uint8), np.arange(1 << 16, dtype=np.uint16)
_KIND[[ord(" "), ord("\n")]] = _SPACE
for _char in filter(_plain_word, map(chr, range(0x530))):
    _KIND[ord(_char)] = (_LETTER if regex.match(r"\p{L}", _char) else _DIGIT if regex.match(r"\p{N}", _char) else _MARK)
    _LOWER[ord(_char)] = ord(_char.lower())


def _shortened(lower: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Length of the English short form ('s 't 'm 'd 're 've 'll) at each of the apostrophes `at`, 0 if there is none."""
    pairs = lower[at + 1].astype(np.uint32) << 16 | lower[at + 2]
    long = np.isin(pairs, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])
    return np.where(np.isin(lower[at + 1], [ord(x) for x in "stmd"]), 2, 3 * long)


def _parts(chars: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The parts that words are cut into, as UTF-16 in lower case, and where each begins. `chars` ends with two line feeds.

    A part is a run of letters, a digit, a run of marks or a short form. A word with other characters stays whole, as it is.
    """
    kind, lower = _KIND[chars], _LOWER[chars]
    solid = kind != _SPACE
    begins = solid.copy()
    begins[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    at = np.flatnonzero(begins & (lower == ord("'")))
    size = _shortened(lower, at)
    at, size = at[size > 0], size[size > 0]
    begins[at + 1] = False
    begins[at + size] = solid[at + size]
    other = kind == _OTHER
    if other.any():
        words = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
        whole = np.logical_or.reduceat(other, words)
        inside = np.append(np.zeros(words[0], bool), np.repeat(whole, np.diff(words, append=len(chars))))
        begins[inside] = False
        begins[words[whole]] = True
        lower[inside] = chars[inside]
    offsets = 2 * np.append(np.flatnonzero(begins[solid]), np.count_nonzero(solid))
    first = np.flatnonzero(begins)
    return pa.Array.from_buffers(pa.large_binary(), len(first),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(lower[solid])]), first


class _Vocabulary:
    """The library's tokenizer, and one on the same file that only merges: it takes parts of words with a space between
    them, spelt as `spelling` has it. `last` tells which ids end a part."""

    def __init__(self, path: str):
        self.whole, self.merging = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.spelling = {}
        for char in {char.lower() for char in map(chr, range(0x530)) if _plain_word(char)}:
            [(self.spelling[ord(char)], _)] = self.whole.pre_tokenizer.pre_tokenize_str(char)
        self.merging.normalizer = None
        self.merging.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        ids = self.whole.get_vocab()
        self.last = np.zeros(max(ids.values()) + 1, bool)
        self.last[[i for token, i in ids.items() if token.endswith(self.whole.model.end_of_word_suffix)]] = True

    def merged(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts of plain words, in lower case."""
        parts, found = sorted(parts, key=str.isascii), []  # few batches then need other spelling
        for at in range(0, len(parts), _TOGETHER):
            text = " ".join(parts[at:at + _TOGETHER])
            text = text if text.isascii() else text.translate(self.spelling)
            [encoded] = self.merging.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint16)
            data, ends = ids.tobytes(), (2 * np.flatnonzero(self.last[ids]) + 2).tolist()
            found += [data[start:end] for start, end in zip([0, *ends], ends)]
        return dict(zip(parts, found, strict=True))


_read_vocabulary = lru_cache(maxsize=2)(_Vocabulary)


class WordTokenizer:
    """Encodes texts without adding special tokens, remembering the ids of each part of a word. The name of a special
    token that stands in a text gets that token's id, as the library has it.

    This vocabulary drops white space and case, so a text's ids are those of its parts in turn. All texts of a call are cut
    into parts at once, and the library merges each different new part once; its own way from a text to parts takes longer
    than the merging and is left to words with unusual characters. The memory is emptied at `remembered` parts.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.vocabulary = _read_vocabulary(path)
        self.tokenizer = self.vocabulary.whole
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()

    def _learn(self, parts: list[bytes]) -> None:
        words = b" \0".join(parts).decode("utf-16-le").split(" ") if parts else []
        ids = self.vocabulary.merged([word for word in words if _plain_word(word)])
        self.known.update((part, ids[word] if word in ids else self._ids(word)) for part, word in zip(parts, words))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 16-bit integers."""
        whole = {i: np.frombuffer(self._ids(text), np.uint16) for i, text in enumerate(texts)
                 if any(name in text for name in self.special)}
        units = [b"" if i in whole else text.encode("utf-16-le") for i, text in enumerate(texts)]
        parts, first = _parts(np.frombuffer(b"\n\0".join([*units, b"", b""]), "<u2"))
        parts = parts.dictionary_encode()
        different, which = parts.dictionary.to_numpy(False).tolist(), np.asarray(parts.indices)
        new = [part for part in different if part not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = different
        self._learn(new)
        found = [self.known[part] for part in different]
        sizes = np.array([len(ids) // 2 for ids in found], np.int64)
        ends, sizes = np.cumsum(sizes)[which], sizes[which]
        done = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(found), np.uint16)[np.repeat(ends - done, sizes) + np.arange(sizes.sum())]
        texts_end = np.cumsum([len(text) // 2 + 1 for text in units])
        cuts = np.append(0, done)[np.searchsorted(first, np.append(0, texts_end))].tolist()
        return [whole.get(i, ids[start:end]) for i, (start, end) in enumerate(zip(cuts, cuts[1:]))]


def load_word_tokenizer(path: str, remembered: int = REMEMBERED) -> WordTokenizer:
    """A tokenizer for one task. The vocabulary at `path` is read once in each Python process, but the remembered words
    go with the task, so that they take no memory from the steps that follow in the same process."""
    return WordTokenizer(path, remembered)


def vocabulary_path(tokenizer_dir: str | None) -> str:
    """The vocabulary's file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
