import random
import re
import string

import pytest
from pyspark.sql.functions import col

from demandcast.llm import secret_scan
from demandcast.llm.secret_scan import (
    fit_secret_model,
    build_labelled_samples,
    scan_secrets,
)
from tests.llm.corpora import random_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# All credentials in this file are fake test values.
FRAGMENTS = [
    *"token Password API_KEY apikey ſecret : = ' \" AKIA 🙂 é x abcde not-a-real-1".split(),
    *[
        " ",
        " ",
        "\n",
        "token:",
        "secret = '",
        "MADEUP0000",
        "AKIAMADEUP000000",
        "0123456789abcdef",
    ],
]


def reference_secret_spans(text, assign_group=2):
    text = text or ""
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 6
    ]
    spans = [(*m.span(assign_group), 6, "assign") for m in assignments]
    spans += [(*m.span(), 20, "access") for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [(*m.span(), 24, "hex") for m in re.finditer("[0-9a-f]+", text)]
    sorted_spans = sorted(spans, key=lambda span: span[0])
    return [
        (kind, start, end)
        for start, end, min_length, kind in sorted_spans
        if end - start >= min_length
    ]


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(13)
    rows = [(n, random_text(rng, 80).capitalize()) for n in range(50)] + [
        (None, None),
        (1, ""),
    ]
    return fit_secret_model(build_labelled_samples(table(rows), sample_size=1500))


def test_rule_based_spans_match_reference_regexes(table, model):
    rng = random.Random(14)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))) for _ in range(400)]
    texts += [None, "", "token:token:abcdefg", "token=" + "a" * 24, "f" * 200_000]
    texts.append("é token=0123456789abcdef01234567 " * 20_000)
    result = scan_secrets(
        table([*enumerate(texts), (None, None), (0, texts[0])]), model
    ).collect()
    assert len(result) == len(texts) + 2
    for row in result:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == reference_secret_spans(row.text)
        model_spans = {span[1:] for span in row.secrets if span.kind == "random"}
        assert model_spans.isdisjoint(
            span[1:] for span in reference_secret_spans(row.text)
        )
    assert {span.kind for row in result for span in row.secrets} == set(
        secret_scan.KINDS
    )


def test_model_distinguishes_unseen_keys_from_identifiers(table, model):
    rng = random.Random(15)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        random_text(rng, 6).replace(" ", separator)
        for separator in ["_", "-", "/", ""] * 40
    ]
    identifiers += [random_text(rng, 6).title().replace(" ", "") for _ in range(40)]
    rows = enumerate(f"see {token}." for token in keys + identifiers)
    detected = [
        row.secrets for row in sorted(scan_secrets(table(rows), model).collect())
    ]
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))] for key, spans in zip(keys, detected)
        )
        >= 196
    )
    assert not any(detected[len(keys) :])


def test_overlapping_secrets_are_redacted_once(table, model):
    texts = [f"é token={'ab12' * 8} and AKIA{'MADEUP00' * 2}.", "nothing here", None]
    scanned_df = scan_secrets(table(enumerate(texts)), model).orderBy("doc_id")
    redacted = scanned_df.select(
        secret_scan.redact(col("text"), col("secrets"), "#")
    ).collect()
    assert redacted == [("é token=# and #.",), ("nothing here",), (None,)]


def test_scan_plan_has_no_python_udf_or_shuffle(frame, model, capsys):
    scan_secrets(
        frame([(1, "text")], "doc_id long, text string").checkpoint(), model
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "regexp_extract_all" in plan and "Python" not in plan and "Exchange" not in plan
    )


def test_model_fitted_on_empty_input_adds_no_detections(table):
    empty_model = fit_secret_model(build_labelled_samples(table([])))
    assert scan_secrets(table([]), empty_model).collect() == []
    assert (
        scan_secrets(table([(1, "q7Zx0Kp2Lw9Vb4Nc8Rt1")]), empty_model).first().secrets
        == []
    )
