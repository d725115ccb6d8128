"""Tests for secret scanning and redaction. All credentials in this file are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, run_report
from tillhouse.llm.queries import secret_report
from tillhouse.llm.secret_scan import LITERAL, redact_secrets, scan_texts


def literals(text):
    return [
        text[finding.start : finding.end]
        for finding in scan_texts(pa.array([text]))[0]
        if finding.kind == LITERAL
    ]


def reference_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(findings)]


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Password",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "token",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "QWERTY12",
        "0123456789ab",
        "abc",
        "\U0001f600",
        "+",
        "${a}",
        "<a>",
        "</",
        "(",
        "\\",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
        f"AKIA{'7' * 24} token={'f' * 24}",
    ]
    for text, row in zip(
        texts, run_report(spark, secret_report, tmp_path, texts), strict=True
    ):
        expected = reference_pattern_spans(text or "")
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith(LITERAL)
        ] == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "x7Kq"; b = a + "9fLm"; db_password = b', ["x7Kq", "9fLm"]),
        ('some prose token = "r2Vb8zQp4" and more', ["r2Vb8zQp4"]),
        ('String privateKey = "r2$Vb!8zQ#p4";', ["r2$Vb!8zQ#p4"]),
        ("dbPwd: str = 'r2Vb8zQp4'", ["r2Vb8zQp4"]),
        ('{"user": "r2Vb8zQp4", "credentials": "u8Jd3kLs0a"}', ["u8Jd3kLs0a"]),
        ("PART=r2Vb8\nexport SIGNING_KEY=${PART}zQp4", ["r2Vb8", "zQp4"]),
        ("passphrase: ${later}\nlater: r2Vb8zQp4", ["r2Vb8zQp4"]),
        ('pwd := "r2Vb"\npwd += "8zQp4"', ["r2Vb", "8zQp4"]),
        ("$a = 'r2Vb8'; $cfg = ['db_pass' => $a . 'zQp4w1'];", ["r2Vb8", "zQp4w1"]),
        ('os.environ["ACCESS_KEY"] = (\n  "r2Vb8"\n  "zQp4"\n)', ["r2Vb8", "zQp4"]),
        ('#define WIFI_PSK "r2Vb8zQp4"', ["r2Vb8zQp4"]),
        ("ENV APP_SECRET r2Vb8zQp4", ["r2Vb8zQp4"]),
        ("<password>r2Vb8zQp4</password>", ["r2Vb8zQp4"]),
        ('url = "Server=db;Pwd=r2Vb8zQp4;"', ["r2Vb8zQp4"]),
        ('connect(host="r2Vb8zQp4", pwd="u8Jd3kLs0a")', ["u8Jd3kLs0a"]),
        ('a = "r2Vb8zQp4"\na = "u8Jd3kLs0a"\npwd = a', ["u8Jd3kLs0a"]),
    ],
)
def test_detects_literals_flowing_into_sensitive_variables(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'title = "r2Vb8zQp4"',
        'password_file = "/etc/r2Vb8zQp4"',
        'pwd = read_input("r2Vb8zQp4")',
        'a = "r2Vb8zQp4"\na = ask()\npwd = a',
        'pwd = "<your password>"',
        "pwd = ${NOT_SET_1}",
        'if pwd == "r2Vb8zQp4": pass',
        "Bring your credentials: everybody must show them.",
        'tokenizer = "r2Vb8zQp4"',
    ],
)
def test_ignores_non_secret_literals(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "a=a+a;pwd=a\n",
        "(",
        "x",
        "a=\"\"\"b='''",
        "pwd='x'+",
        "token  ",
        "a>",
    ],
)
def test_scans_long_adversarial_input_to_the_end(unit):
    assert literals(unit * 20_000 + '\n\n;psk = "r2Vb8zQp4"')[-1] == "r2Vb8zQp4"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('url = "jdbc:mysql://db:3306/app?pwd=r2Vb8zQp4"', ["r2Vb8zQp4"]),
        ('url = "https://host:8443/v1?access_key=r2Vb8zQp4&page=2"', ["r2Vb8zQp4"]),
        (
            "part=r2Vb8\nurl=jdbc:mysql://${part}:3306/app?pwd=u8${part}zQp4",
            ["r2Vb8", "u8", "zQp4"],
        ),
        ('a = """b = "c = \'d = `pwd=r2Vb8zQp4`\'" """', ["r2Vb8zQp4"]),
        pytest.param("a=" * 50_000 + "pwd=r2Vb8zQp4", ["r2Vb8zQp4"], id="chain"),
        pytest.param(
            "b=1\n" + "a=${b}:" * 20_000 + "pwd=r2Vb8zQp4",
            ["r2Vb8zQp4"],
            id="chain of placeholders",
        ),
    ],
)
def test_detects_nested_assignments_at_any_depth(text, expected):
    assert literals(text) == expected


def test_host_and_port_are_not_treated_as_reassignment():
    assert literals('db = "r2Vb8zQp4"\nurl = "jdbc:mysql://db:3306/app"\npwd = db') == [
        "r2Vb8zQp4"
    ]


@pytest.mark.parametrize(
    "opening", ["plain words " * 30, "a" * 300], ids=["sentence", "padding"]
)
def test_detects_secret_after_long_prefix(opening):
    value = f"{opening}r2Vb8zQp4{opening}"
    assert literals(f'pwd = "{value}"') == [value]
    assert literals(f'a = "{opening}"\npwd = a + "r2Vb8zQp4" + a') == [
        opening,
        "r2Vb8zQp4",
    ]
    assert literals(f'pwd = "{opening}"') == []


@pytest.mark.parametrize("value", ['"<{0}>"', '"{0}change" + "-me{0}"'])
def test_ignores_long_placeholders(value):
    assert literals("pwd = " + value.format("r2Vb8zQp4" * 40)) == []


def test_scores_full_value_when_too_long_to_materialize():
    doubling_assignments = 'a = "q"\n' + "a = a + a\n" * 5000
    assert literals(doubling_assignments + "pwd = a") == []
    assert literals(doubling_assignments + 'pwd = a + "7" + a') == ["q", "7"]


def test_overlapping_findings_are_redacted_once(spark):
    texts = [
        f"\U0001f600 token={'ab' * 15} and AKIA{'Q' * 16}.",
        'a = "x7Kq9fLm"\npwd = a',
        "nothing",
        None,
    ]
    expected = [
        "\U0001f600 [SECRET] and [SECRET].",
        'a = "[SECRET]"\npwd = a',
        None,
        None,
    ]
    assert evaluate_column(spark, redact_secrets("text"), texts) == expected
