"""Load a byte-level BPE model from a `tokenizer.json` file, and build its pre-tokenizer and automaton."""

import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from gaugeworks.llm.bpe_automaton import compile_merges

WORD_BPE_FILE = "word_bpe_49k.json"

# Each Python worker caches token ids for the first words it sees, up to about this many bytes of words.
MAX_CACHE_BYTES = 6_000_000

# Common pattern for tokenizers with an end-of-word suffix. No word spans a space, and a run of letters is one word.
_SPACED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The built-in word pattern of the ByteLevel pre-tokenizer when `use_regex` is set.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


def _flatten_steps(component: dict | None, key: str) -> list[dict]:
    if component is None:
        return []
    return (
        [step for child in component[key] for step in _flatten_steps(child, key)]
        if component["type"] == "Sequence"
        else [component]
    )


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, bypassing the special case for word-final sigma."""
    return text.replace("Σ", "σ").lower()


def _collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace into one space. Most texts take a fast path that skips the regex."""
    text = text.replace("\n\n", " ").replace("\n", " ")
    return (
        text
        if text.isprintable() and "  " not in text
        else regex.sub(r"\s{2,}|[^\S ]", " ", text)
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_whitespace
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", "\\\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _validate_spec(spec: dict) -> None:
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if spec["model"].get(name)]
    unsupported += [
        name
        for token in spec["added_tokens"]
        for name in token_options
        if token.get(name)
    ]
    if (
        spec["model"]["type"] != "BPE"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or unsupported
    ):
        raise ValueError(
            f"only plain byte-level BPE is supported; options in use: {unsupported}"
        )


def _concat_id_lists(ids: pa.ListArray, offsets: pa.Array | list[int]) -> pa.ListArray:
    """Concatenate the token id lists between consecutive `offsets`."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _encode_distinct_pieces(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids for each list of pieces, encoding each distinct piece only once."""
    dict_encoded = pieces.flatten().dictionary_encode()
    return _concat_id_lists(
        encode(dict_encoded.dictionary).take(dict_encoded.indices), pieces.offsets
    )


class Tokenizer:
    """BPE encoder matching the `tokenizers` library, without special token insertion, truncation or padding.

    Special tokens already present in a text keep their ids. Letter classes and casing follow Python's Unicode
    tables, so characters from newer Unicode versions may be split differently.
    """

    def __init__(self, spec: dict):
        _validate_spec(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        special_tokens = sorted(self.special, key=len, reverse=True)
        self._special_names = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._words = regex.compile(
            _get_word_pattern(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.special).items()
        }
        id_to_token = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self.joins_bytes = spec["decoder"] is not None
        self.labels = [token.encode() for token in id_to_token]
        if self.joins_bytes:
            unicode_to_byte = str.maketrans(
                dict(zip(_BYTE_TO_UNICODE, range(256), strict=True))
            )
            for token_id in set(vocabulary.values()).difference(self.special.values()):
                self.labels[token_id] = (
                    id_to_token[token_id].translate(unicode_to_byte).encode("latin-1")
                )

        byte_ids = [vocabulary[char] for char in _BYTE_TO_UNICODE]
        final_byte_ids = [vocabulary[char + suffix] for char in _BYTE_TO_UNICODE]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = compile_merges(
            {*byte_ids, *final_byte_ids}, merges, len(id_to_token)
        )
        self._inner = np.array(byte_ids)
        self._final = np.array(final_byte_ids)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids for each text, splitting on special tokens and encoding the segments between them."""
        segments, take_indices, offsets = [], [], [0]
        special_indices = {token: index for index, token in enumerate(self.special)}
        for text in texts:
            for index, part in enumerate(self._special_names.split(text)):
                if index % 2:
                    take_indices.append(special_indices[part])
                else:
                    take_indices.append(len(special_indices) + len(segments))
                    segments.append(self._normalized(part))
            offsets.append(len(take_indices))
        segments = pa.array(segments, pa.string())
        if self._words.pattern == _SPACED_WORD_PATTERN:
            ids = _encode_distinct_pieces(
                pc.split_pattern(segments, " "), self._split_and_encode
            )
        else:
            ids = self._split_and_encode(segments)
        ids = pa.concat_arrays(
            [
                pa.array([[token_id] for token_id in self.special.values()], ids.type),
                ids,
            ]
        )
        return _concat_id_lists(ids.take(pa.array(take_indices, pa.int64())), offsets)

    def _normalized(self, text: str) -> str:
        for normalize in self._normalizers:
            text = normalize(text)
        return text

    def _split_and_encode(self, segments: pa.Array) -> pa.ListArray:
        is_space_delimited = self._words.pattern == _SPACED_WORD_PATTERN
        split_words = partial(self._words.findall, concurrent=False)
        words = [
            (text,) if is_space_delimited and text.isalpha() else split_words(text)
            for text in segments.to_numpy(False).tolist()
        ]
        return _encode_distinct_pieces(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, and run the automaton on cache misses."""
        cache_indices = pc.index_in(words, self._known_words)
        uncached_words = words.filter(cache_indices.is_null())
        ids = pa.concat_arrays([self._known_ids, self._paths(uncached_words)])
        cache_indices = pc.replace_with_mask(
            cache_indices,
            cache_indices.is_null(),
            np.arange(len(self._known_ids), len(ids), dtype="i"),
        )
        if self._known_words.nbytes < MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _paths(self, words: pa.Array) -> pa.ListArray:
        offsets = np.cumulative_sum(
            pc.binary_length(words).to_numpy(), include_initial=True
        )
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self._inner[word_bytes]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._final[word_bytes[last_byte_indices]]
        token_ids, token_offsets = self.automaton.paths(symbols, offsets)
        return pa.ListArray.from_arrays(
            np.array(token_offsets, np.int32), np.array(token_ids, np.int32)
        )


@lru_cache(maxsize=4)
def load_tokenizer(name: str = WORD_BPE_FILE, folder: str | None = None) -> Tokenizer:
    """Load and compile a tokenizer file from `folder` (default `$TOKENIZER_DIR`). Executors do not need access to it."""
    return Tokenizer(
        json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
    )
