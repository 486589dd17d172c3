"""Token ids of whole texts from a word-level byte-pair tokenizer file.

Tokens never reach over a word, a run of digits or a run of signs, and words
recur, so each worker remembers the ids of the words it has met and asks the
tokenizer only for new ones, many at a time.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

from fieldhouse.llm.memory import remembered

REMEMBERED = 150_000  # words and stretches whose ids a worker keeps
LONGEST_REMEMBERED = 48  # characters
CHARACTERS_AT_ONCE = 1_000_000  # of the texts whose words are held at a time
WORD = re.compile(r"'?[^\W\d_]+(?:'[^\W\d_]+)*|\d+|(?:[^\w\s]|[_\x1c-\x1f])+")


class WordTokenizer:
    """Ids as the tokenizer gives them without special tokens.

    Fits byte-level tokenizer files that normalise with NFC and lower case, split
    texts into words, digits and runs of signs, and mark the end of a word.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer(self.tokenizer.model)  # for normalised words of letters only: no need to find them
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids straight from the tokenizer."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE:
                yield from self.encode_some(some)
                some, size = [], 0
        yield from self.encode_some(some)

    def encode_some(self, texts: list[str | None]) -> list[bytes]:
        known, split, ids, new = self.stretches, [], [], set()
        for text in texts:
            parts = None if self.unusual(text) else text.replace("\n", " ").split(" ")
            got = list(map(known.get, parts)) if parts else [self.whole(text) if text else b""]
            if None in got:
                new.update([p for p, g in zip(parts, got) if g is None])
            split.append(parts)
            ids.append(got)
        found = self.learn(new)
        for parts, got in zip(split, ids):
            if None in got:
                got[:] = [found[p] if g is None else g for p, g in zip(parts, got)]
        return list(map(b"".join, ids))

    def unusual(self, text: str | None) -> bool:
        """Texts whose parts can't be told apart by spaces and letters alone."""
        return not text or "Σ" in text or any(s in text for s in self.special)

    def learn(self, stretches: set[str]) -> dict[str, bytes]:
        """Ids of new stretches between spaces; the short ones are also remembered while there is room."""
        words = {s: WORD.findall(unicodedata.normalize("NFC", s).lower()) for s in stretches}
        found = self.word_ids(list(set().union(*words.values()).difference(self.words)))
        for word, ids in found.items():
            if len(word) <= LONGEST_REMEMBERED and len(self.words) < REMEMBERED:
                self.words[word] = ids
        ids = {s: b"".join([found[p] if p in found else self.words[p] for p in parts]) for s, parts in words.items()}
        for stretch, own in ids.items():
            if len(stretch) <= LONGEST_REMEMBERED and len(self.stretches) < REMEMBERED:
                self.stretches[stretch] = own
        return ids

    def word_ids(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single words; plain ones are encoded as one text and cut after each word's last token."""
        plain = [w for w in words if w.isalpha()]
        found = {w: self.whole(w) for w in words if not w.isalpha()}
        (text,) = self.plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
        ids = np.array(text.ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else []
        if len(ends) != len(plain):
            return found | {w: self.whole(w) for w in plain}
        raw, start = ids.tobytes(), 0
        for word, end in zip(plain, ends):
            found[word] = raw[4 * start : 4 * end]
            start = int(end)
        return found


def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    return remembered(("words", tokenizer_file), lambda: WordTokenizer(tokenizer_file))
