from clicktide.llm import quality
from clicktide.llm.quality import (
    DEFAULT_RULES,
    Rule,
    judge_quality,
    order_rules,
    plan_cascade,
    run_cascade,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_by_id, generate_text

QUALITY_METRICS = [
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]


def test_metrics_match_brute_force(documents, texts):
    actual = collect_by_id(
        judge_quality(documents, report=QUALITY_METRICS),
        *(metric.__name__ for metric in QUALITY_METRICS),
    )
    assert actual == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Each text deliberately violates the rule it is keyed by; the None entry passes all rules.
    words = generate_text(1, 100).split()
    texts_by_rule = {
        None: generate_text(1, 100),
        "too_short": None,
        "repetitive": f"{generate_text(1, 30)} " * 3,
        "symbol_heavy": "### ".join(words),
        "repeated_lines": "".join(f"{word}\nmenu\nhome\n" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "few_letters": " ".join(map(str, range(100))),
        "odd_word_length": " ".join(word * 12 for word in words),
    }
    result = run_cascade(
        make_documents_df(spark, dict(enumerate(texts_by_rule.values()))), DEFAULT_RULES
    )
    assert collect_by_id(result, "rejected_by", "kept") == {
        doc_id: (name, name is None) for doc_id, name in enumerate(texts_by_rule)
    }


def test_rule_order_does_not_affect_kept_documents(documents):
    assert collect_by_id(judge_quality(documents), "kept") == collect_by_id(
        run_cascade(documents, DEFAULT_RULES[::-1]), "kept"
    )


def test_cascade_short_circuits_on_rejected_documents(documents):
    def fail_on_empty_text(texts):
        return [1 // len(text.split()) for text in texts]

    rules = [
        quality.TOO_SHORT,
        Rule("fragile", (fail_on_empty_text,), lambda value: value > 0),
    ]
    assert set(
        collect_by_id(run_cascade(documents, rules), "rejected_by").values()
    ) == {None, "too_short"}


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    cheap, expensive, other = QUALITY_METRICS[:3]
    rules = [
        Rule(name, (metric,), bool)
        for name, metric in zip("abcd", [expensive, cheap, other, cheap])
    ]
    rejection_mask_counts = {0b0001: 50, 0b0110: 20, 0b0010: 5, 0b1000: 1, 0: 100}
    assert [
        rule.name
        for rule in order_rules(
            rules, {cheap: 1, other: 1, expensive: 10}, rejection_mask_counts
        )
    ] == list("bdac")


def test_plan_orders_rule_with_no_rejections_last(documents):
    noop_rule = Rule("idle", (quality.n_symbols,), lambda n_symbols: n_symbols < 0)
    assert plan_cascade(documents, [noop_rule, quality.TOO_SHORT]) == [
        quality.TOO_SHORT,
        noop_rule,
    ]
