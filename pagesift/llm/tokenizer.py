"""A vocabulary file of the ``tokenizers`` or ``sentencepiece`` library, in a form that tasks can be sent."""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from pagesift.llm.batches import SMALL_SLICE_BYTES, sizes_to_offsets, slice_by_bytes
from pagesift.llm.word_cache import ID, PUNCTUATION, Encode, WordCache

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The steps of a vocabulary that treat a word alike wherever it stands, and the splitters that drop all white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel"},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

_WORD_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class Tokenizer:
    """Encodes whole texts as its library does, with no special tokens added, no truncation and no padding."""

    library: str
    vocabulary: bytes

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file. A relative name lies in ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Changes with anything that could change the ids: the vocabulary, the library or its version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.vocabulary
        ).hexdigest()

    def encodes_by_word(self) -> bool:
        """Whether the vocabulary's own settings prove that a text's ids are those of its words, end to end."""
        if self.library != "tokenizers":
            return False
        settings = json.loads(self.vocabulary)
        splitter, *later = _flatten_steps(settings["pre_tokenizer"]) or [{}]
        normalizers = _flatten_steps(settings["normalizer"])
        return (
            _matches_any(splitter, _WORD_SPLITTERS)
            and all(
                _matches_any(step, _LOCAL_STEPS + _WORD_SPLITTERS) for step in later
            )
            and all(
                _matches_any(step, _LOCAL_STEPS) and step["type"] != "ByteLevel"
                for step in normalizers
            )
            and all(
                token["content"].split() == [token["content"]]
                for token in settings["added_tokens"]
            )
            and not settings["model"].get("dropout")
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """For slices of the batches: their rows, the ids of their ``text`` end to end, and each text's bounds."""
        for batch in batches:
            encode_texts, slice_bytes = self._encoder
            for part in slice_by_bytes(batch["text"], slice_bytes):
                yield batch[part], *encode_texts(batch["text"][part])

    def __getstate__(self) -> dict:
        return {"library": self.library, "vocabulary": self.vocabulary}

    @cached_property
    def _encoder(
        self,
    ) -> tuple[Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], int]:
        """Made once in each worker, which keeps a broadcast tokenizer, and so its cache, from one task to the next."""
        if not self.encodes_by_word():
            return partial(_encode_whole, self._load()), SMALL_SLICE_BYTES
        return WordCache(self._load(), self._folds_words()).encode, _WORD_SLICE_BYTES

    def _folds_words(self) -> bool:
        settings = json.loads(self.vocabulary)
        part_of_word = re.compile(rf"\w*[{re.escape(PUNCTUATION)}]*")
        return (
            {"type": "Lowercase"} in _flatten_steps(settings["normalizer"])
            and _flatten_steps(settings["pre_tokenizer"])[0]["type"]
            != "WhitespaceSplit"
            and not any(
                part_of_word.fullmatch(token["content"])
                for token in settings["added_tokens"]
            )
        )

    def _load(self) -> Encode:
        """Both libraries keep to the task's one core."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            )
            return lambda texts: [processor.encode(text) for text in texts]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            found.ids
            for found in model.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _encode_whole(encode: Encode, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = encode(texts.to_pylist())
    return np.fromiter(chain.from_iterable(encoded), ID), sizes_to_offsets(
        list(map(len, encoded))
    )


def _flatten_steps(setting: dict | None) -> list[dict]:
    if setting and setting["type"] == "Sequence":
        return [
            step
            for inner in setting.get("normalizers", setting.get("pretokenizers"))
            for step in _flatten_steps(inner)
        ]
    return [setting] if setting else []


def _matches_any(step: dict, kinds: list[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in kind.items()) for kind in kinds
    )
