import re
from itertools import pairwise

import xxhash

from airtally.llm import queries
from airtally.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.samples import (
    collect_by_id,
    create_docs_df,
    make_edge_case_texts,
    generate_text,
    generate_words,
)


def split_sentences(text, rule):
    """Yield each sentence as a list of (word, trailing whitespace) pairs, splitting long sentences into chunks."""
    sentences = [[]]
    for word, space in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences[-1].append((word, space))
        if "\n" in space or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append([])
    for sentence in filter(None, sentences):
        boundaries = {0, len(sentence)}
        if len(sentence) > rule.max_sentence_words:
            hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word, _ in sentence]
            for window_start in range(len(sentence) - rule.piece_words + 1):
                boundaries.add(
                    min(
                        range(window_start, window_start + rule.piece_words),
                        key=hashes.__getitem__,
                    )
                )
        yield from (
            sentence[start:stop] for start, stop in pairwise(sorted(boundaries))
        )


def find_sentence_spans(sentences, rule):
    """Yield (first, last) indices of the shortest span satisfying `rule` from each sentence, in both directions."""
    for origin in range(len(sentences)):
        for indices in (range(origin, len(sentences)), range(origin, -1, -1)):
            n_words = 0
            for n_sentences, index in enumerate(indices, 1):
                n_words += len(sentences[index])
                if (
                    n_words >= rule.enough_words
                    or n_sentences >= rule.sentences
                    and n_words >= rule.min_words
                ):
                    yield min(origin, index), max(origin, index)
                    break


def brute_force_sentence_dedup(texts, rule=SpanRule()):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id] or ""
        sentences, removed_indices = list(split_sentences(text, rule)), set()
        for first, last in sorted(set(find_sentence_spans(sentences, rule))):
            span = tuple(
                word for sentence in sentences[first : last + 1] for word, _ in sentence
            )
            removed_indices.update(range(first, last + 1) if span in seen else ())
            seen.add(span)
        kept_words = (
            word + space
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
            for word, space in sentence
        )
        deduplicated[doc_id] = (
            re.match(r"\s*", text, re.ASCII)[0] + "".join(kept_words),
        )
    return deduplicated


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    texts = {
        1: "A b. C d! É f? Own.",
        2: 'Start "here." A  b.\nC d! É f? End',
        3: "A b. C d! Not the third.",
        4: "One.\nTwo\nThree. Between. One.\nTwo\nThree.",
    }
    result_df = remove_repeated_sentences(
        create_docs_df(spark, texts), SpanRule(min_words=1)
    )
    assert collect_by_id(result_df, "text", "spans") == {
        1: (texts[1], []),
        2: ('Start "here." End', [(14, 31)]),
        3: (texts[3], []),
        4: ("One.\nTwo\nThree. Between. ", [(25, 40)]),
    }


def test_keeps_short_duplicates_and_removes_long_duplicate_sentence(spark):
    long_sentence = " ".join(generate_words(1, 55)) + "."
    texts = {
        doc_id: f"{generate_text(10 + doc_id, 32)} Yes. No. Well. {generate_text(20 + doc_id, 32)}\n{long_sentence}"
        for doc_id in (1, 2)
    }
    actual = collect_by_id(
        remove_repeated_sentences(create_docs_df(spark, texts)), "text"
    )
    assert actual == {1: (texts[1],), 2: (texts[2].removesuffix(long_sentence),)}


def test_removes_short_final_sentence_of_duplicate_passage(spark):
    passage = " ".join(generate_words(1, 30)) + ". The end."
    actual = collect_by_id(
        remove_repeated_sentences(
            create_docs_df(spark, {1: passage, 2: f"Own. {passage}"})
        ),
        "text",
    )
    assert actual == {1: (passage,), 2: ("Own. ",)}


def test_detects_unpunctuated_duplicates_regardless_of_context(spark):
    passages = {
        doc_id: generate_words(-1000 - doc_id // 2, 51) for doc_id in range(400)
    }
    unique_words = {
        doc_id: [f"own{doc_id}x{position}" for position in range(doc_id % 37)]
        for doc_id in passages
    }
    texts = {
        doc_id: " ".join(
            unique_words[doc_id][:20] + passages[doc_id] + unique_words[doc_id][20:]
        )
        for doc_id in passages
    }
    actual = collect_by_id(
        remove_repeated_sentences(create_docs_df(spark, texts)), "text"
    )
    assert actual == brute_force_sentence_dedup(texts)
    for doc_id, (text,) in actual.items():
        n_removed = len(texts[doc_id].split()) - len(text.split())
        assert n_removed >= SpanRule().min_words if doc_id % 2 else n_removed == 0
        assert [
            word for word in text.split() if word.startswith("own")
        ] == unique_words[doc_id]


def test_handles_long_run_of_one_word(spark):
    texts = {1: "la " * 20_000, 2: "la " * 60}
    assert collect_by_id(
        remove_repeated_sentences(create_docs_df(spark, texts)), "text"
    ) == brute_force_sentence_dedup(texts)


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 24)} {generate_text(0, 64)} {generate_text(-doc_id - 500, 16)}"
        for doc_id in range(1, 300)
    }
    actual = collect_by_id(
        remove_repeated_sentences(create_docs_df(spark, texts)), "text"
    )
    assert actual == brute_force_sentence_dedup(texts)
    assert [
        doc_id for doc_id, (text,) in actual.items() if generate_text(0, 64) in text
    ] == [1]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    assert collect_by_id(
        remove_repeated_sentences(odd), "text"
    ) == brute_force_sentence_dedup(make_edge_case_texts())
    assert remove_repeated_sentences(nothing).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.without_repeated_sentences(spark, sample_dir), "text"
    ) == brute_force_sentence_dedup(sample_texts)
