"""Secret scan: credentials in text, by known shapes and by entropy.

Known shapes are assignments to words such as password, access keys and long hexadecimal
strings.  Any other long run of key characters with both letters and digits is a
candidate: a window of fixed width slides over it, and the Shannon entropy of each window
comes from the one before by the counts of the character that enters and the one that
leaves.  A candidate counts as a secret when some window reaches the threshold of its
character class and no allow-list pattern matches it.

Built-in expressions only.  A null text is empty and has no findings.  Spans are in code
points with exclusive ends; repeated documents are scanned each by itself.  Time grows in
proportion to the text, also for one run of key characters of any length.  A column named
secrets is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.spans import bound, listed, of_kind, with_matches
from citypulse.llm.storage import table

ASSIGNMENT = (r"""(?:(?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
KINDS = {
    "assign": (ASSIGNMENT, r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""),
    "access": (r"AKIA[A-Z0-9]{16,}", "AKIA"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", r"(?<![0-9a-f])[0-9a-f]{24}"),
}
SHORTEST_VALUE = 6

CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_=-]++")
WINDOW = 20

# Bits per character that a window must reach, by the class of the whole candidate.
THRESHOLDS = {r"^[0-9A-Fa-f]+$": 3.0, r"^[A-Z0-9]+$|^[a-z0-9]+$": 3.5, r"": 3.7}

# Random-looking but harmless: UUIDs, subresource digests, placeholders, dated names.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|x{6}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
)


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of an ASCII text."""
    def weight(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def changed(state: Column, code: Column, by: int) -> Column:
        """The state after one more or one less of the character."""
        n = F.get(state["counts"], code)
        counts = F.concat(F.slice(state["counts"], F.lit(1), code), F.array(n + by), F.slice(state["counts"], code + 2, F.lit(128)))
        return F.struct(counts.alias("counts"), (state["total"] + weight(n + by) - weight(n)).alias("total"), state["best"].alias("best"))

    def peak(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            less = F.when(i >= window, changed(state, F.get(codes, i - window), -1)).otherwise(state)
            return bound(bound(less, lambda s: changed(s, F.get(codes, i), 1)), lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(i >= window - 1, F.greatest(s["best"], F.log2(F.lit(float(window))) - s["total"] / window))
                .otherwise(s["best"]).alias("best")))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["best"])

    return bound(F.transform(F.split(text, ""), F.ascii), peak)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """docs with secrets, an array of (start, rank, kind, end) in order of start, then kind.

    rank is 0 for assign, 1 for access, 2 for hex and 3 for entropy.
    """
    names = {kind: f"found {kind}" for kind in (*KINDS, "entropy")}
    patterns = {names[k]: v for k, v in KINDS.items()} | {names["entropy"]: (CANDIDATE, CANDIDATE)}

    def random_looking(m: Column) -> Column:
        need = F.lit(None).cast("double")
        for shape, bits in reversed(THRESHOLDS.items()):
            need = F.when(m["text"].rlike(shape), bits).otherwise(need) if shape else F.lit(bits)
        return ~m["text"].rlike("|".join(allowed)) & (peak_entropy(m["text"]) >= need)

    good = {
        "assign": lambda m: F.length(F.regexp_extract(m["text"], ASSIGNMENT, 1)) >= SHORTEST_VALUE,
        "access": lambda m: F.lit(True), "hex": lambda m: F.lit(True), "entropy": random_looking,
    }
    def span(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                  F.lit(kind).alias("kind"), m["end"].alias("end"))

    spans = [F.transform(F.filter(F.col(names[kind]), good[kind]), span(rank, kind)) for rank, kind in enumerate(names)]
    return (with_matches(docs, "text", patterns)
            .withColumn("secrets", F.array_sort(F.concat(*spans))).drop(*names.values()))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["rank"] < len(KINDS))
    counts = [of_kind("secrets", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
