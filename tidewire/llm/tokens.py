"""Fast exact tokenisation of whole texts inside a task.

A byte-pair tokenizer treats the words of a text one by one, and words repeat.
:func:`encode_texts` therefore splits texts, at single spaces or into words,
encodes each different part of a batch once and puts the ids together again with
numpy.  The ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How byte-level BPE splits a text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joined(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """The lists one after another, and their lengths."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``begins``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def blank_ends(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which strings begin, and which end, with white space; empty ones do both."""
    size = pc.binary_length(parts).to_numpy(zero_copy_only=False)
    left = pc.binary_length(pc.utf8_ltrim_whitespace(parts)).to_numpy(zero_copy_only=False)
    right = pc.binary_length(pc.utf8_rtrim_whitespace(parts)).to_numpy(zero_copy_only=False)
    return (left < size) | (size == 0), (right < size) | (size == 0)


class ByteLevelWords:
    """Byte-level BPE by the ranks of a ``.tiktoken`` file, without special tokens.

    A space belongs to the word after it.
    """

    def __init__(self, path: str):
        import tiktoken

        ranks = self.ranks = read_ranks(path)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        return joined([self.encoding.encode_ordinary(t) for t in texts])

    def whole(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encoding.encode_to_numpy(text).astype(np.uint32)

    def words(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that follow a space and neither begin nor end with white space."""
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids = self.whole(" " + " ".join(parts.to_numpy(zero_copy_only=False).tolist()))
        part_ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        bounds = np.searchsorted(np.cumsum(self.token_bytes[ids]), part_ends) + 1
        return ids, np.diff(bounds, prepend=0)


class WordEndWords:
    """BPE with word ends and lower case by a JSON file of the tokenizers library, without special tokens.

    The tokenizer drops white space.  Words of plain Latin text go straight to its
    merge step and are remembered, about ``keep`` at most; between white space,
    anything with other characters takes the library's whole way.
    """

    def __init__(self, path: str, keep: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: to_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))})
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known = defaultdict(itertools.count().__next__)  # numbers new words as they are looked up
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        return joined([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Where the ids of plain words in lower case stand among the remembered ones."""
        if len(self.known) > self.keep:
            self._forget()
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, words.to_numpy(zero_copy_only=False)), np.int64, len(words))
        fresh = " ".join(itertools.islice(self.known, before, None)).translate(self.letters).split()
        ids, lengths = joined([[t.id for t in self.model.tokenize(w)] for w in fresh])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What :func:`encode_texts` returns."""
        runs, kinds, bounds = latin_words(texts)
        coded = runs.dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary
        kind = np.empty(len(words), np.uint8)
        kind[codes] = kinds
        plain, other = np.flatnonzero(kind > OTHER), np.flatnonzero(kind == OTHER)
        numbers = self._numbers(pc.utf8_lower(words.take(pa.array(plain))))
        more, more_lengths = self.texts(words.take(pa.array(other)).to_pylist())
        slots = np.full(len(words), len(self.lengths) + len(other))  # the empty run at the end, for white space
        slots[plain], slots[other] = numbers, len(self.lengths) + np.arange(len(other))
        ids, lengths = place(np.concatenate([self.ids, more]), np.concatenate([self.lengths, more_lengths, [0]]), slots)
        ids, sizes = place(ids, lengths, codes)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[bounds]


@functools.lru_cache(maxsize=1)
def word_end_words(path: str) -> WordEndWords:
    """The encoder for a tokenizer file; tasks that run in one Python worker share it and the words it remembers."""
    return WordEndWords(path)


# Kinds of bytes, and of the runs that they form.
WHITE, OTHER, LETTER, DIGIT, MARK = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = MARK
KINDS[list(b" \t\n\r")] = WHITE
KINDS[[c for c in range(128) if chr(c).isalpha()]] = LETTER
KINDS[list(b"0123456789")] = DIGIT


def latin_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts cut into words and white space, the kind of each run, and where each text's runs begin
    (one more entry than texts).

    Words are runs of letters or of marks, single digits, and the English endings
    after an apostrophe ('s, 't, 'm, 'd, 're, 've, 'll).  What stands between
    white space stays whole, as ``OTHER``, if it holds anything but ASCII and the
    letters from U+00C0 to U+00FF.  Every text gets a line end, so no run but
    white space reaches over two texts.
    """
    texts = pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8)[:bounds[-1]]
    kinds = KINDS[text]
    latin = np.flatnonzero(text == 0xC3)  # the first byte of U+00C0 to U+00FF
    latin = latin[(text[latin + 1] != 0x97) & (text[latin + 1] != 0xB7)]  # signs of multiplication and division
    kinds[latin] = kinds[latin + 1] = LETTER
    begins = kinds == DIGIT
    begins[0] = True
    begins[1:] |= kinds[1:] != kinds[:-1]

    marks = np.flatnonzero(text == ord("'"))
    marks = marks[begins[marks] & (kinds[marks + 1] == LETTER)]
    first, second = text[marks + 1] | 32, text[marks + 2] | 32  # in lower case
    short = marks[np.isin(first, list(b"stmd"))]
    long = marks[np.isin(first, list(b"rv")) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))]
    begins[short + 1] = begins[long + 1] = False
    begins[short + 2] = begins[long + 3] = True

    other = np.flatnonzero(kinds == OTHER)
    if len(other):
        white = np.concatenate([[-1], np.flatnonzero(kinds == WHITE)])
        ends = np.unique(np.searchsorted(white, other))
        starts = white[ends - 1] + 1
        begins[ragged(starts + 1, white[ends] - starts - 1)] = False
        kinds[starts] = OTHER
    begins = np.flatnonzero(begins)
    runs = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(np.append(begins, len(text))), data])
    return runs, kinds[begins], np.searchsorted(begins, bounds)


def place(ids: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs with ``lengths`` in ``ids``, those that ``which`` names, in its order, and their lengths."""
    sizes = lengths[which]
    return ids[ragged((np.cumsum(lengths) - lengths)[which], sizes)], sizes


def encode_texts(words: ByteLevelWords | WordEndWords, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of whole texts one after another, and where each text begins in them (one more entry than texts).

    Null texts count as empty.
    """
    count = len(texts)
    if not count:
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(words, WordEndWords):
        return words.encode(texts)
    split = pc.split_pattern(texts, " ")
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    first = bounds[:-1]
    coded = split.flatten().dictionary_encode()
    codes, parts = coded.indices.to_numpy(), coded.dictionary
    blank_start, blank_end = blank_ends(parts)
    odd = blank_start | blank_end
    ids, lengths = words.words(parts.filter(pa.array(~odd)))
    more, more_lengths = words.texts([" " + p for p in parts.filter(pa.array(odd)).to_pylist()])
    slots = np.empty(len(parts), np.int64)
    slots[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(parts))
    slots = slots[codes]
    # The first part of a text has no space before it; and where white space
    # surrounds a space, words reach over more than one part.
    opening = parts.take(pa.array(codes[first])).to_pylist()
    runs = blank_start[codes]
    runs[1:] &= blank_end[codes[:-1]]
    runs[first] = False
    for i in np.unique(np.searchsorted(first, np.flatnonzero(runs), side="right") - 1).tolist():
        slots[first[i]:bounds[i + 1]] = len(parts) + count  # the empty run at the end
        opening[i] = texts[i].as_py()
    slots[first] = len(parts) + np.arange(count)
    first_ids, first_lengths = words.texts(opening)
    ids, sizes = place(np.concatenate([ids, more, first_ids]), np.concatenate([lengths, more_lengths, first_lengths, [0]]), slots)
    return ids, np.concatenate([[0], np.cumsum(sizes)])[bounds]
