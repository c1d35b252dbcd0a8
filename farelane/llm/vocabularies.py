"""Published tokenizers as encoders of single words, with the bytes of each id.

A vocabulary cuts a text into words that the tokenizer encodes independently of
one another, so a task encodes each distinct word once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import sentencepiece
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from farelane.llm.byte_pairs import WordIds, split_words

#: Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 350_000
#: In place of the ids of a word that a vocabulary can't give back.
LOST = -1


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, read by Spark from any store."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable bytes
    stand for themselves, all others for letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """What the two kinds have in common: ids of many texts, word by word."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self)

    def forget(self) -> None:
        """Free the remembered words: a Python worker may stay when its task has ended."""
        self.__dict__.pop("words", None)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The bytes of each id."""
        return np.array([len(piece) for piece in self.pieces], np.int64)

    def restored(self, words: list[bytes], found: list[list[int]]) -> list[list[int]]:
        """The words' ids, but LOST where their pieces don't give the word back."""
        pieces = self.pieces
        return [ids if b"".join([pieces[i] for i in ids]) == word else [LOST] for word, ids in zip(words, found)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, with LOST among them if they don't stand for the whole text."""
        if len(self.words) > REMEMBERED:
            self.forget()
        return self.words.ids([self.split(text) for text in texts])


class ByteLevelVocabulary(Vocabulary):
    """A ``tokenizers`` file of byte-level BPE.  Strings that look like special
    tokens are ordinary text."""

    @cached_property
    def model(self) -> Model:
        return Tokenizer.from_str(self.content.decode()).model

    @cached_property
    def pieces(self) -> list[bytes]:
        letters = byte_letters()
        ids = {i: piece for piece, i in json.loads(self.content)["model"]["vocab"].items()}
        return [bytes(letters.get(c, 0x3F) for c in ids.get(i, "")) for i in range(max(ids) + 1)]

    split: Callable = staticmethod(split_words)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        # The merges alone, as words are split already.  A batch of the whole tokenizer
        # starts a thread for each core, whose memory every Python worker keeps.
        letters = {b: letter for letter, b in byte_letters().items()}
        found = (self.model.tokenize(word.decode("latin-1").translate(letters)) for word in words)
        return self.restored(words, [[token.id for token in tokens] for tokens in found])


class SentencePieceVocabulary(Vocabulary):
    """A ``sentencepiece`` model of BPE, which puts a blank before each text.

    No piece goes on behind a letter with a blank, so a text may be cut before
    every blank that follows something else.  Each word is kept without its first
    blank, as the model adds it again.
    """

    BLANKS = re.compile(r" *[^ ]+(?: +\Z)?| +")

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
            raise ValueError("the model has pieces that span words")
        return model

    @cached_property
    def pieces(self) -> list[bytes]:
        names = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        return [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in names]

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [word[1:] for word in self.BLANKS.findall(" " + text)]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        found = self.model.encode([word.decode() for word in words], num_threads=1)
        return self.restored([b" " + word for word in words], found)


class WordVocabulary(Vocabulary):
    """A ``tokenizers`` file of BPE that drops white space and ends words with a mark.

    Strings of special tokens become these tokens.  No token and no rule reaches
    across a blank, so a text may be cut at every blank.
    """

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.content.decode())

    @cached_property
    def count(self) -> int:
        return self.tokenizer.get_vocab_size()

    @cached_property
    def names(self) -> list[str]:
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.count)]

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        # One at a time: a batch starts a thread for each core of the machine, whose
        # memory every Python worker keeps, and holds all words' encodings at once.
        return [self.tokenizer.encode(word.decode(), add_special_tokens=False).ids for word in words]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with blanks between them: the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))
