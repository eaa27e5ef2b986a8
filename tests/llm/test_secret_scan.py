"""All credentials in this file are synthetic test data."""

import random
import re
from base64 import b64encode
from string import ascii_letters, digits
from textwrap import wrap

import pytest

from shelfmark.llm.secret_scan import (
    SecretScanner,
    find_common_identifiers,
    scan_secrets,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, make_prose

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def fixed_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def random_secret(seed: int, length: int = 32) -> str:
    return "7" + "".join(
        random.Random(seed).choices(ascii_letters + digits, k=length - 1)
    )


def find_novel_secrets(text: str, identifiers: tuple = ()) -> list[str]:
    return [
        text[span.start : span.end]
        for span in SecretScanner(identifiers).scan(text)
        if span.kind == "novel"
    ]


def test_fixed_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["abcde", "0123456789ab", "AKIA", "ABCDEFG2", "f"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1500)
    ] + EDGE_CASE_ROWS
    rows += [
        (2000, "token=token: abcdefgh"),
        (2001, f"{make_prose(1, 300_000)} AKIA{'Q' * 16} {'a' * 1_000_000}"),
    ]
    actual = [
        (row.doc_id, [span[:3] for span in row.secrets if span.kind != "novel"])
        for row in scan_secrets(documents(spark, rows))
        .select("doc_id", "secrets")
        .collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, fixed_spans(text or "")) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "template",
    [
        'signing_key = "{}"',
        "Authorization: Bearer {}",
        "postgres://admin:{}@db.example.com/shop",
        "the passphrase is {0} and again {0}",
        make_prose(1, 200) + "\ncredentials: {}\n" + make_prose(2, 200),
    ],
    ids=["assignment", "header", "url", "repeated", "amid-prose"],
)
def test_detects_random_strings_in_sensitive_context(template):
    secrets = [random_secret(seed, 16 + seed) for seed in range(30)]
    assert all(
        secret in find_novel_secrets(template.format(secret)) for secret in secrets
    )


@pytest.mark.parametrize(
    "template",
    [
        'pwd = "{}"',
        "{{'password': '{}', 'user': 'ann'}}",
        "export DB_PASSWORD={} && run",
        'the password is "{}", keep it',
        "Key=main;Pwd={};Database=shop",
        "postgres://admin:{}@db.example.com/shop",
        "password:\n  {}\nuser: ann",
        "secret: >-\r\n\r\n" + " " * 60 + "{}\r\n",
        'signing_key = \\\n    "{}"',
        "password_of_the_account_that_loads_the_prices_every_night"
        + " " * 60
        + '= "{}"',
    ],
)
def test_detects_full_values_containing_punctuation(template):
    alphabet = ascii_letters + digits + "!#$%&*+,.;<>?@^~"
    samples = (random.Random(seed).choices(alphabet, k=12 + seed) for seed in range(30))
    for secret in [
        "k9#Qz!7vL@2x$Rm4",
        "k9#Qz!7v",
        *("7" + "".join(characters) + "x" for characters in samples),
    ]:
        assert find_novel_secrets(template.format(secret)) == [secret]


def test_detects_quoted_value_with_spaces_quotes_and_non_ascii_characters():
    secret = "k9 Qz\\\"7vä'L€2x"
    assert find_novel_secrets(f'pwd = "{secret}"') == [secret]


def test_multiline_assignment_marks_only_next_line_as_sensitive():
    assert find_novel_secrets(
        f"Authorization:\n  Basic {random_secret(1)}\nrequest {random_secret(2)}"
    ) == [random_secret(1)]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n" + " " * 20, "\\n"])
def test_detects_entire_private_key_body(spark, line_break):
    lines = wrap(b64encode(random.Random(0).randbytes(48 * 8 + 4)).decode(), 64)
    body = line_break.join(lines)
    pem_text = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----\nrequest {random_secret(1)}"
    spans = scan_secrets(documents(spark, [(1, pem_text)])).first().secrets
    assert [pem_text[span.start : span.end] for span in spans] == [body]
    assert find_novel_secrets(pem_text.replace("PRIVATE", "PUBLIC")) == []
    assert all(
        line in " ".join(find_novel_secrets(pem_text.partition(lines[5])[0]))
        for line in lines[:5]
    )


def test_detects_service_prefixed_token_without_context():
    assert find_novel_secrets(f"see ghp_{random_secret(1)} here") == [
        f"ghp_{random_secret(1)}"
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"request {random_secret(1)} took long",
        f"the key\nrequest {random_secret(1)} took long",
        'signing_key = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        'signing_key = "YOUR_PRIVATE_TOKEN_PLACEHOLDER"',
        "signing_key = default_application_credentials",
        "qzvBlorfWuxnip9 = load()\nsigning_key = qzvBlorfWuxnip9Old",
        "the key responsibilities are overwhelmingly administrative",
        'pwd = "********************"',
        'pwd = "                    "',
        'password = "<YOUR_PASSWORD_PLACEHOLDER>"',
        'token = os.environ["ACCESS_TOKEN"]',
        "secret = settings.database.password",
        "password:\n  default_application_credentials",
        'sorted(rows, key=lambda row: row["name"])',
        "-----BEGIN PRIVATE KEY-----\n<paste it here>\n-----END PRIVATE KEY-----",
    ],
)
def test_ignores_compressible_strings_and_non_sensitive_contexts(text):
    assert find_novel_secrets(text) == []


def test_common_identifiers_suppress_false_positives_but_not_duplicated_secrets(spark):
    rows = [
        (doc_id, f"call(quibbleZonkFrobnicator)\nkey = {random_secret(1)}")
        for doc_id in range(5)
    ]
    identifiers = find_common_identifiers(
        documents(spark, [*rows, (6, "only_seen_once"), *EDGE_CASE_ROWS])
    )
    assert identifiers == ["quibbleZonkFrobnicator"]
    assert find_novel_secrets(
        "key = quibbleZonkFrobnicator"
    ) and not find_novel_secrets("key = quibbleZonkFrobnicator", identifiers)
    assert find_novel_secrets(rows[0][1], identifiers) == [random_secret(1)]


def test_empty_input_returns_no_findings(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, find_common_identifiers(docs)).collect() == []
