"""Matching a batch takes time and memory for its results, and not for the keywords of other folders."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from pagesift.operators.automaton import KeywordAutomaton


def test_keywords_of_other_scopes_are_never_held_for_a_whole_batch():
    words = [f"{number:03d}" for number in range(1000)]
    n_texts = 1000
    automaton = KeywordAutomaton(pa.table({"keyword": words, "scope": words}))
    lines = pa.array([None, [], *[[" ".join(words), "007"]] * n_texts])
    scopes = pa.array([["000"], ["000"], *[["001", "007", "elsewhere"]] * n_texts])
    tracemalloc.start()
    try:
        found = automaton.match(lines, scopes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [
        {"keyword": word, "scope": word, "hits": hits}
        for word, hits in [("001", 1), ("007", 2)]
    ]
    assert found.to_pylist() == [[], [], *[expected] * n_texts]
    assert peak < 30 * 2**20


def test_keywords_of_other_scopes_are_not_even_found(monkeypatch):
    words = [f"<{number}>" for number in range(100)]
    occurrences = KeywordAutomaton._occurrences
    found = []

    def recording(*given):
        for some in occurrences(*given):
            found.extend(some)
            yield some

    monkeypatch.setattr(KeywordAutomaton, "_occurrences", recording)
    automaton = KeywordAutomaton(pa.table({"keyword": words, "scope": words}))
    matches = automaton.match(
        pa.array([[" ".join(words)]] * len(words)), pa.array([[word] for word in words])
    )
    assert matches.to_pylist() == [
        [{"keyword": word, "scope": word, "hits": 1}] for word in words
    ]
    assert len(found) == len(words)


@pytest.mark.parametrize("n_keywords", [0, 1, 60])
@pytest.mark.parametrize("n_bytes", [3, 2**17])
def test_odd_texts_and_repeated_keywords_match_as_a_plain_search_does(
    monkeypatch, n_keywords, n_bytes
):
    for limit in ("_BYTES_AT_A_TIME", "_BYTES_PER_PASS"):
        monkeypatch.setattr(f"pagesift.operators.automaton.{limit}", n_bytes)
    draw = random.Random(1)
    strings = pa.list_(pa.string())

    def letters(most: int) -> str:
        return "".join(draw.choices("ab\xe9", k=draw.randrange(most + 1)))

    keywords = [(letters(3), draw.choice("wxyz")) for _ in range(n_keywords)] * 2
    lines = [
        None,
        [],
        [""],
        *([letters(8) for _ in range(draw.randrange(4))] for _ in range(60)),
    ]
    scopes = [
        draw.choice([None, [], ["v"], ["w"], ["w", "x"], ["z", "v", "y", "w"]])
        for _ in lines
    ]
    columns = [
        pa.array([row[place] for row in keywords], pa.string()) for place in (0, 1)
    ]
    automaton = KeywordAutomaton(pa.table(columns, ["keyword", "scope"]))
    for batch in (slice(0, 0), slice(0, 20), slice(20, None)):
        found = automaton.match(
            pa.array(lines, strings)[batch], pa.array(scopes, strings)[batch]
        ).to_pylist()
        for matches, its_lines, its_scopes in zip(
            found, lines[batch], scopes[batch], strict=True
        ):
            counted = [
                (word, scope, sum(word in line for line in its_lines or ()))
                for word, scope in keywords
            ]
            expected = [
                (word, scope, hits)
                for word, scope, hits in counted
                if hits and scope in (its_scopes or ())
            ]
            assert sorted(tuple(match.values()) for match in matches) == sorted(
                expected
            )
