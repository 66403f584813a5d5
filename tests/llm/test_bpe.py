"""Test that the transducer is exact and minimal, and that the codec matches the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from fibrescout.llm.bpe import compile_codec
from fibrescout.llm.bpe_rules import BpeRules, check_supported
from fibrescout.llm.tokenizing import LibraryEncoder, read_definition
from fibrescout.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)

# Synthetic text covering special tokens, contractions, unusual whitespace, combining marks and Unicode case mapping.
EDGE_CASE_TEXTS = [
    "It's  THEY'RE 'd ''s x'll'Ve don’t 12.5% <|endoftext|>a<|startoftext|><|ENDOFTEXT|> <|endoftext|>́",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́e Å 각 ²½Ⅷ a b\x85c\x1cd e　f​g 👩‍👩‍👧 \U00010d50",
    "".join(f"a{chr(code)}b{chr(code)}!{chr(code)}1 " for code in range(0x400)),
    "aaaaaaaaaaaaaaa " + "ab" * 30_000 + " " + "=" * 5001,
]
_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "'", "<|endoftext|>", "The", "ing", "́", "Σ", "1", ".", "?!"]
)
TEXTS = st.lists(
    st.lists(_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def library(name) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@pytest.fixture(scope="module")
def rules(name) -> BpeRules:
    return BpeRules(read_definition(name))


@pytest.fixture(scope="module")
def forgetful_encoder(name) -> LibraryEncoder:
    return LibraryEncoder(read_definition(name), memo_bytes=2000)


def lookup_token_ids(lexicon: Transducer, words: list[bytes]) -> dict[bytes, list[int]]:
    known_mask, ids = lexicon.translate(pa.array(words, pa.binary()))
    return dict(
        zip(
            [word for word, is_known in zip(words, known_mask) if is_known],
            ids.to_pylist(),
            strict=True,
        )
    )


_WORDS = st.text("abé\x00", max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(_WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(_WORDS)
)
def test_transducer_is_exact_and_minimal(entries, extra_words):
    lexicon = Transducer.compile(entries)
    assert lookup_token_ids(lexicon, [*entries, *extra_words]) == entries

    # A minimal transducer has one state per distinct residual (a prefix's suffix-to-output map), plus the final state.
    residuals = set()
    for prefix in {
        word[:length] for word in entries for length in range(len(word) + 1)
    }:
        residual = {
            word[len(prefix) :]: tuple(ids)
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        while len({ids[:1] for ids in residual.values()}) == 1 and all(
            residual.values()
        ):
            residual = {suffix: ids[1:] for suffix, ids in residual.items()}
        residuals.add(frozenset(residual.items()))
    assert lexicon.n_states == len(residuals) + 1


def test_memory_mapped_transducer_preserves_entries(tmp_path):
    entries = {b"walking": [1, 9], b"talking": [2, 9], b"walk": [3]}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    mapped = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert not any(array.flags.owndata or array.flags.writeable for array in mapped)
    assert lookup_token_ids(mapped, [*entries, b"talk", b"walkings"]) == entries


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_splitting_and_merging_match_library(library, rules, forgetful_encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    chunks, words = rules.words(pa.array(texts))
    merged = rules.merge(words.distinct)
    assert merged.to_pylist() == list(map(rules._merge_one, words.distinct.to_pylist()))
    assert chunks.spell(words.spell(merged)).to_pylist() == expected
    assert forgetful_encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decoding_arbitrary_ids_matches_library(library, rules, ids):
    decoded = rules.decode(pa.array([[*ids, None, -1], None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_document_round_trip_matches_library(spark, name, library, lexicon_words):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[:2],
                *(generate_text(rng, 200) for _ in range(30)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows)
    codec = compile_codec(docs, name, lexicon_words=lexicon_words)
    results = codec.decode(codec.encode(docs)).collect()
    assert len(results) == len(rows)
    for row in results:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)
    lexicon = Transducer.memory_map(SparkFiles.get(codec.lexicon_file))
    assert bool(lookup_token_ids(lexicon, [b"ri", b" ri"])) == bool(lexicon_words)


def test_rejects_unsupported_tokenizer(name):
    definition = json.loads(read_definition(name))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level BPE"):
        check_supported(definition)
