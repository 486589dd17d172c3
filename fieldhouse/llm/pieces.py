"""SentencePiece encoding and decoding of a text column.

Byte-pair encoding has a property that makes it linear: every prefix of a text
ends in one certain token, whatever follows. So for each position the encoder
takes the tokens an automaton finds ending there and keeps the single one that
is compatible with the last token of the prefix before it; two tokens are
compatible when the merge rules, applied to their joined text, give the same
two tokens again. The ids are then read backwards from the end of the text.

No piece of the vocabulary joins a letter to a following word mark, so a text
falls into independent stretches at word marks. Their ids are remembered per
Python worker, because most words recur.
"""

from __future__ import annotations

import codecs
import re
import string
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.memory import remembered

MARK = "▁"  # stands for a space in pieces
REMEMBERED = 250_000  # words in each generation whose ids a worker keeps
REMEMBERED_PAIRS = 400_000
LONGEST_REMEMBERED = 48  # characters; longer stretches seldom recur


class PieceEncoder:
    """Encodes and decodes with one byte-pair SentencePiece model file.

    The model must use byte fallback, a leading word mark and no text
    normalisation; other models are refused.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        probe = "  Aé ﬁ①\n"
        if model.normalize(probe) != MARK + probe.replace(" ", MARK):
            raise ValueError("the model normalises text, which this encoder does not do")
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.text_of = [model.id_to_piece(i) for i in ids]
        self.bytes_of = {i: bytes([int(self.text_of[i][1:-1], 16)]) for i in ids if model.is_byte(i)}
        if len(self.bytes_of) != 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = [i for i, _ in sorted(self.bytes_of.items(), key=lambda x: x[1])]
        self.hidden = {i for i in ids if model.is_control(i)}
        self.unknown = next((i for i in ids if model.is_unknown(i)), None)
        self.id_of = {self.text_of[i]: i for i in plain}
        self.score_of = {self.text_of[i]: model.get_score(i) for i in plain}
        if any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", p, re.S) for p in self.id_of):
            raise ValueError("a piece of the model reaches over the start of a word")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.stretches = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.length = [len(p) for p in self.text_of]
        self.after = [Followers(self, i) for i in ids]
        self.first = dict.fromkeys(self.id_of.values(), True)
        self.first |= {i: False for p, i in self.id_of.items() if self.merged(p) != [p]}
        self.pairs = 0  # remembered in ``after``
        joined = {b for p in self.id_of for a, b in zip(p, p[1:]) if a.isalpha()}
        self.closing = "".join(c for c in string.punctuation if c not in joined)
        self.known, self.line_starts = KnownWords(self, MARK), KnownWords(self, "")
        self.newline = self.stretch_ids("\n")
        shown = [self.bytes_of.get(i) or self.text_of[i].replace(MARK, " ").encode() for i in ids]
        for i in ids:
            shown[i] = b"" if i in self.hidden else " ⁇ ".encode() if i == self.unknown else shown[i]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.width = np.array([len(x) for x in shown], np.int64)
        self.begins = np.cumsum(self.width) - self.width
        self.marked = np.array([self.text_of[i].startswith(MARK) for i in ids])
        self.part_of_character = np.array([self.bytes_of.get(i, b"\0") >= b"\x80" for i in ids])

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by applying the best merge again and again."""
        parts = list(text)
        score, none = self.score_of.get, -float("inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their texts stand together."""
        a, b = self.text_of[left], self.text_of[right]
        bridged = any(a[i:] + b[:j] in self.id_of for i in range(len(a)) for j in range(1, len(b) + 1))
        return not bridged or self.merged(a + b) == [a, b]

    def stretch_ids(self, text: str) -> bytes:
        """Ids of one stretch as 32-bit integers."""
        last = [-1] * len(text)  # last token of the prefix up to each character; -1: a character without a piece
        after = [self.first] * (len(text) + 1)  # which tokens may follow that prefix; the one at -1 is empty
        done = -1
        for end, (length, token) in self.automaton.iter(text):
            if end > done and after[end - length][token]:
                last[end], after[end], done = token, self.after[token], end
        out: list[int] = []
        at = len(text) - 1
        while at >= 0:
            token = last[at]
            if token >= 0:
                out.append(token)
                at -= self.length[token]
            else:
                out.extend(self.byte_ids[b] for b in reversed(text[at].encode("utf-8", "surrogatepass")))
                at -= 1
        out.reverse()
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; nothing for null and empty text."""
        if not text:
            return b""
        if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
            return b"".join(map(self.stretch_ids, self.stretches.findall(MARK + text.replace(" ", MARK))))
        return b"".join(map(self.known.__getitem__, text.split(" ")))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: byte tokens joined to characters, the leading space dropped."""
        out, at = [], 0
        while at < len(ids):
            end = at
            while end < len(ids) and ids[end] in self.bytes_of:
                end += 1
            if end > at:
                out.append(characters(b"".join(self.bytes_of[i] for i in ids[at:end])))
                at = end
                continue
            if ids[at] == self.unknown:
                out.append(" ⁇ ")
            elif ids[at] not in self.hidden:
                out.append(self.text_of[ids[at]])
            at += 1
        return "".join(out).removeprefix(MARK).replace(MARK, " ")

    def decode_rows(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of many rows; row ``i`` holds the ids from ``ends[i]`` to ``ends[i + 1]``.

        Tokens are replaced by their bytes for all rows at once. Rows with
        bytes that are parts of characters, or with control tokens, take the
        careful way one by one.
        """
        width = self.width[ids]
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        starts = ends[filled]
        leading = starts[self.marked[ids[starts]]]
        width[leading] -= 1
        begins = self.begins[ids]
        begins[leading] += 1
        upto = np.concatenate([[0], np.cumsum(width)])
        raw = self.shown[np.repeat(begins - upto[:-1], width) + np.arange(upto[-1])]
        texts = pa.Array.from_buffers(
            pa.large_string(), len(ends) - 1, [None, pa.py_buffer(upto[ends].astype(np.int64)), pa.py_buffer(raw)]
        )
        careful = self.part_of_character[ids] | (self.width[ids] == 0)
        rows = np.unique(np.searchsorted(ends, np.flatnonzero(careful), side="right") - 1)
        if len(rows):
            mask = np.zeros(len(texts), bool)
            mask[rows] = True
            own = [self.decode(ids[ends[r] : ends[r + 1]].tolist()) for r in rows]
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(own, pa.large_string()))
        return texts


class Followers(dict):
    """Whether each token may follow the token ``left``; judged when first asked for."""

    def __init__(self, encoder: PieceEncoder, left: int):
        super().__init__()
        self.encoder, self.left = encoder, left

    def __missing__(self, right: int) -> bool:
        fit = self.encoder.compatible(self.left, right)
        if self.encoder.pairs < REMEMBERED_PAIRS:
            self.encoder.pairs += 1
            self[right] = fit
        return fit


class KnownWords(dict):
    """Ids of words that follow ``before``; those met lately are kept.

    Words are kept in two generations. A full one becomes the older, whose
    words return to the newer one when they recur; the others are forgotten.
    """

    def __init__(self, encoder: PieceEncoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:
            first, *rest = word.split("\n")
            return self.encoder.newline.join([self[first], *map(self.encoder.line_starts.__getitem__, rest)])
        ids = self.older.get(word)
        if ids is None:
            ids = self.found(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def found(self, word: str) -> bytes:
        """Ids of a new word; no piece joins a word to the punctuation that closes it."""
        bare = word.rstrip(self.encoder.closing)
        if bare and bare != word and bare[-1].isalpha():
            return self[bare] + self.encoder.line_starts[word[len(bare) :]]
        return self.encoder.stretch_ids(self.before + word)


codecs.register_error("replace-each-byte", lambda fault: ("�", fault.start + 1))


def characters(raw: bytes) -> str:
    """UTF-8 text in which each byte that belongs to no character becomes U+FFFD."""
    return raw.decode("utf-8", "replace-each-byte")


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model file, loaded once."""
    return remembered(("pieces", model_file), lambda: PieceEncoder(model_file))


def encode_text(text: Column, model_file: str) -> Column:
    """Token ids of ``text`` as an array of integers; null counts as empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = encoder(model_file)
        rows = [own.encode(t.as_py()) for t in texts]
        ends = array("i", [0])
        for row in rows:
            ends.append(ends[-1] + len(row) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(text)


def decode_ids(ids: Column, model_file: str) -> Column:
    """Text of an array of token ids; null counts as no ids."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        flat = rows.flatten().to_numpy(zero_copy_only=False)
        return encoder(model_file).decode_rows(flat, ends).cast(pa.string())

    return text(ids)


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the token ids of a text column in column ``ids``.

    Every row stays, with all its columns; a column already named like ``ids``
    is replaced. Null and empty texts have no ids.
    """
    return docs.withColumn(ids, encode_text(F.col(text), model_file))
