import random

import pytest

from clicktide.llm import jobs
from clicktide.llm.licenses import LICENSE_NAMES, Notice, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_by_id, generate_text


def test_matches_include_spans_and_edit_distance(spark):
    texts = {
        1: "Né sous MIT-Licence; GNU Genral  Pubic\nLicense.",
        2: "Submit license plates to the mit",
        3: "license",
    }
    documents = (
        make_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    actual = collect_by_id(scan_licenses(documents), "notices")
    assert actual[2] == actual[3] == []
    text_bytes = texts[1].encode()
    assert [
        (match.label, match.word, match.edits, text_bytes[match.start : match.end])
        for match in actual[1]
    ] == [
        ("mit", 2, 1, b"MIT-Licence"),
        ("gpl", 5, 2, b"Genral  Pubic\nLicense"),
    ]


def test_seed_filter_finds_all_matches_within_max_edits(spark):
    # The notice is deliberately misspelled with up to five random edits.
    notice = Notice("x", "all rights are hereby reserved", 3)
    rng = random.Random(2)
    texts = {}
    expected = {}
    for doc_id in range(150):
        misspelled = notice.phrase
        for _ in range(doc_id % 6):
            pos = rng.randrange(len(misspelled))
            misspelled = (
                misspelled[:pos]
                + rng.choice(["", "e", "r", " "])
                + misspelled[pos + rng.randint(0, 1) :]
            )
        texts[doc_id] = (
            f"{generate_text(doc_id, doc_id % 3)} {misspelled} {generate_text(doc_id + 1, doc_id % 2)}"
        )
        words = brute_force.alphanumeric_words(texts[doc_id])
        candidates = (
            " ".join(ngram)
            for width in range(1, len(words) + 1)
            for ngram in brute_force.windows(words, width)
        )
        min_edits = min(
            brute_force.edit_distance(candidate.encode(), notice.phrase.encode())
            for candidate in candidates
        )
        expected[doc_id] = [min_edits] if min_edits <= notice.max_edits else []
    assert (
        collect_by_id(
            scan_licenses(make_documents_df(spark, texts), [notice]), "notices.edits"
        )
        == expected
    )


def test_rejects_notice_too_short_for_max_edits(documents):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(documents, [Notice("x", "gpl", 1)])


def test_license_notices_job_matches_brute_force_on_exact_names(
    spark, texts, table_texts, tmp_path
):
    all_texts = dict(
        enumerate([*texts.values(), *table_texts.values(), "an apache licence"])
    )
    make_documents_df(spark, all_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {}
    for doc_id, text in all_texts.items():
        words = brute_force.alphanumeric_words(text)
        labels_by_pos = {
            pos: label
            for label, phrase, _ in LICENSE_NAMES
            for pos, window in enumerate(
                brute_force.windows(words, len(phrase.split()))
            )
            if " ".join(window) == phrase
        }
        match_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        expected[doc_id] = (
            len(words),
            len(labels_by_pos),
            *match_bounds,
            ",".join(sorted(set(labels_by_pos.values()))),
        )
    result = jobs.license_notices(spark, str(tmp_path))
    assert (
        collect_by_id(
            result, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )
    assert collect_by_id(result, "labels", "score")[len(all_texts) - 1] == (
        "apache",
        pytest.approx(13 / 14),
    )
