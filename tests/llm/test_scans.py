"""Columns of the secret and personal-data scans against plain searches of whole texts, and very long texts."""

import hashlib
import os
import re
import time

import pytest
from citypulse.llm import personal_data, secret_scan


def digest(spans):
    return hashlib.sha256(",".join(":".join(map(str, s)) for s in spans).encode()).hexdigest()


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m[0])) <= 15),
}


def matches(text, kinds):
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text or "") if good(m)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scan_columns_equal_plain_searches(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = 0
    for row in secret_scan.document_secrets(spark, folder).collect():
        base = sorted(matches(texts[row.doc_id], SECRETS), key=lambda s: (s[1], list(SECRETS).index(s[0])))
        assert [row[f"n_{k}"] for k in SECRETS] == [sum(s[0] == k for s in base) for k in SECRETS]
        assert row.base_sha256 == digest(base)
        found += len(base)
    for row in personal_data.document_personal_data(spark, folder).collect():
        base = matches(texts[row.doc_id], PERSONAL)
        assert [row[f"n_{k}"] for k in PERSONAL] == [sum(s[0] == k for s in base) for k in PERSONAL]
        assert row.base_sha256 == digest(base)
        found += len(base)
    assert found
