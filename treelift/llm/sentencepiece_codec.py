"""Encode and decode with a SentencePiece model by the tokenizers library.

The model file is a protobuf message; its pieces, scores and normaliser settings are
read here and rebuilt as a tokenizer: a unigram model from the scores, or the merges
of a byte-pair model from the order of its pieces, with bytes for unknown characters.
Every distinct word that a task meets is also encoded by the SentencePiece library,
and a document tells whether the two ever disagree.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import tokenizer_file
from treelift.session import ship_package
from treelift.sources.tables import read_table

# The metaspace marker that stands for a space within pieces.
MARKER = "▁"
# Piece types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
GROUP = 256
# New words that the libraries are given at once: what they return is far larger than the ids.
WORDS = 16384


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; lengthy and fixed values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file states."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True

    @classmethod
    def parsed(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                score = float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
                model.pieces.append((piece.get(1, b"").decode("utf-8"), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                spec = dict(fields(value))
                model.character_map = spec.get(2, b"")
                model.dummy_prefix, model.remove_extra_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        if model.kind not in (UNIGRAM, BPE) or any(kind == USER_DEFINED for _, _, kind in model.pieces):
            raise ValueError("only unigram and byte-pair models without user-defined pieces are supported")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """The pairs that make up each piece, best piece first."""
        usable = {piece: score for piece, score, kind in self.pieces if kind == NORMAL}
        found = [(-score, at, piece[:cut], piece[cut:]) for at, (piece, score) in enumerate(usable.items()) for cut in range(1, len(piece))
                 if piece[:cut] in usable and piece[cut:] in usable]
        return [(left, right) for _, _, left, right in sorted(found, key=lambda pair: pair[:2])]

    def tokenizer(self):
        """The model as a tokenizer of already normalised text."""
        from tokenizers import Tokenizer, models

        unknown = next((at for at, piece in enumerate(self.pieces) if piece[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(piece, score) for piece, score, _ in self.pieces], unknown, self.byte_fallback))
        vocabulary = {piece: at for at, (piece, _, _) in enumerate(self.pieces)}
        name = None if unknown is None else self.pieces[unknown][0]
        return Tokenizer(models.BPE(vocabulary, self.merges(), unk_token=name, fuse_unk=True, byte_fallback=self.byte_fallback))

    def normaliser(self):
        """A function from raw text to the text that the pieces spell."""
        from tokenizers import normalizers

        charsmap = normalizers.Precompiled(self.character_map) if self.character_map else None

        def normalise(text: str) -> str:
            text = charsmap.normalize_str(text) if charsmap else text
            if self.remove_extra_spaces:
                text = re.sub(" {2,}", " ", text).strip(" ")
            return ((" " if self.dummy_prefix and text else "") + text).replace(" ", MARKER)

        return normalise


class Codec:
    """Encoder, decoder and parity check of one model in one process."""

    def __init__(self, data: bytes, capacity: int = 6_000_000):
        import sentencepiece

        self.model = PieceModel.parsed(data)
        self.normalise = self.model.normaliser()
        self.tokenizer = self.model.tokenizer()
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.bytes = [bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else piece.replace(MARKER, " ").encode("utf-8")
                      for piece, _, kind in self.model.pieces]
        # Words can be encoded alone if no piece has a marker behind another character.
        inner = any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece, _, kind in self.model.pieces if kind == NORMAL)
        self.split = (lambda text: [text]) if inner else re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+").findall
        self.capacity, self.held = capacity, 0
        # Ids of each word as 32-bit integers, and the words for which SentencePiece gives others.
        self.known: dict[str, bytes] = {}
        self.disputed: set[str] = set()

    def _new(self, words: list[str]) -> dict[str, bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = list(accumulate(map(len, ids), initial=0))
        packed = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
        # The library puts its own prefix in front, but not before an empty text, which a marker alone would be.
        prefix = self.model.dummy_prefix
        theirs = self.reference.encode([word.replace(MARKER, " ")[prefix:] for word in words], num_threads=1)
        marker = [self.reference.piece_to_id(MARKER)]
        self.disputed.update(word for word, own, other in zip(words, ids, theirs) if own != (marker if prefix and word == MARKER else other))
        return {word: packed[4 * a:4 * b] for word, a, b in zip(words, ends, ends[1:])}

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids of each text as little-endian 32-bit integers, and whether SentencePiece agrees on all its words."""
        return self.encode_normal(list(map(self.normalise, texts)))

    def encode_normal(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The same for texts that the normaliser has already been through."""
        split = [self.split(text) if text else [] for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        new = {word for words, ids in zip(split, found) if None in ids for word, known in zip(words, ids) if known is None}
        fresh, listed = {}, list(new)
        for low in range(0, len(listed), WORDS):
            fresh |= self._new(listed[low:low + WORDS])
        for words, ids in zip(split, found):
            if None in ids:
                ids[:] = [fresh[word] if known is None else known for word, known in zip(words, ids)]
        self.held += sum(map(len, new))
        if self.held > self.capacity:
            self.known, self.held = {}, sum(map(len, new))
        self.known.update(fresh)
        return list(map(b"".join, found)), [not self.disputed or self.disputed.isdisjoint(words) for words in split]

    def spells(self, ids: bytes, normal: str) -> bool:
        """Whether ids, as ``encode`` gives them, decode to a normalised text."""
        return self.decode(np.frombuffer(ids, "<i4")) == normal.replace(MARKER, " ")[self.model.dummy_prefix:]

    def forget(self) -> None:
        """Free the memory that holds the words met so far."""
        self.known, self.held = {}, 0

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell, without the prefix that encoding put in front."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


_codecs: dict[int, Codec] = {}


def codec(data: bytes) -> Codec:
    """This process's codec for a model file."""
    key = zlib.crc32(data)
    if key not in _codecs:
        _codecs[key] = Codec(data)
    return _codecs[key]


def encoded(text: Column | str, model: bytes) -> Column:
    """Struct of ``ids`` (array of int), ``parity`` (whether SentencePiece agrees) and ``round_trip``
    (whether the ids decode to the normalised text) for a text; null and empty texts have no ids.

    One function does all three, so that a task needs one Python process and a text is sent to it once.
    """

    @F.arrow_udf("ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for texts in batches:
            parts = [_encoded_part(own, texts.slice(low, GROUP)) for low in range(0, len(texts), GROUP)]
            yield pa.concat_arrays(parts or [_encoded_part(own, texts)])
        own.forget()  # the process may go on with other work

    return encode(text)


def _encoded_part(own: Codec, texts: pa.Array) -> pa.StructArray:
    normal = [own.normalise(text or "") for text in texts.to_pylist()]
    ids, parity = own.encode_normal(normal)
    ends = np.cumsum([0, *[len(x) // 4 for x in ids]])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
    return pa.StructArray.from_arrays([lists, pa.array(parity, pa.bool_()), pa.array(map(own.spells, ids, normal), pa.bool_())],
                                      ["ids", "parity", "round_trip"])


def decoded(ids: Column | str, model: bytes) -> Column:
    """The text that an array of ids spells; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own, flat = codec(model), np.asarray(lists.flatten())
        ends = np.cumsum([0, *np.asarray(lists.value_lengths().fill_null(0))])
        return pa.array([own.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) and decode them again.

    Returns doc_id, ids, n_ids, parity and round_trip (whether decoding gives the text
    that the model's normaliser leaves; null counts as empty). Repeated rows are
    encoded each, and other columns play no part.
    """
    ship_package(docs.sparkSession)

    coded = docs.select("doc_id", encoded("text", model).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("long").alias("n_ids"), "coded.parity", "coded.round_trip")


def piece_documents(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode all ``documents`` with a SentencePiece model: doc_id, ids, n_ids, parity, round_trip."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_file(model))
