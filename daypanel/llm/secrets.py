"""Find credentials, and tell live-looking ones from examples that everyone copies.

Patterns give the candidates. Each candidate's hash is then looked at over the whole corpus: in
how many repositories, and with how many owners, does it occur? A value that several owners have
is an example or a test vector; one that a single owner has looks like a credential in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import row_key, text_or_empty


@dataclass(frozen=True)
class Pattern:
    """``regex`` finds candidates from left to right; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1
    #: Report a match only where a single owner has the value.
    owned_only: bool = False


BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    # In these two the least length is in the pattern: a run that is too short holds no longer match.
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

#: Formats that say less by themselves, so that the owners of a value have to decide.
OWNED_PATTERNS = (
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", owned_only=True),
    # Keys have a long unbroken run with a digit in it, which names and titles in words don't.
    Pattern("prefixed", r"\b(?:gh[pousr]_|xox[abprs]-(?:[0-9]+-)*|sk-(?:[a-z]+-)?|sk_live_)(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}[A-Za-z0-9_-]*", owned_only=True),
    # Encrypted keys begin with header lines that hold single hyphens; five of them end a key.
    Pattern("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))++", owned_only=True),
)


def find_spans(text: Column, pattern: Pattern) -> Column:
    """The matches of a pattern as an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``hash``.

    The text between the matches gives their places: a match starts where the pieces and matches before it end.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern.regex), 0)
    value = F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
    matches = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, pattern.regex, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,hash:bigint>>").alias("spans"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["before"])
        end = begin + F.coalesce(F.length(m["whole"]), F.lit(0))
        span = F.struct(F.lit(pattern.kind).alias("kind"), begin.alias("start"), end.alias("end"), F.xxhash64(m["value"]).alias("hash"))
        long_enough = F.coalesce(F.length(m["value"]) >= pattern.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    # Most texts have no match; they are read once and build no arrays.
    return F.when(text.rlike(pattern.regex), F.aggregate(matches, start, add)["spans"])


def ownership(candidates: DataFrame) -> DataFrame:
    """``hash``, ``n_repositories`` and ``n_owners`` of every candidate value.

    Repeats of a value within one repository are reduced first, so a value in a third of all
    documents reaches the last step as one row for each repository and task. The counts are exact,
    since one owner more or less decides whether a value is live.
    """
    pairs = candidates.select("hash", "repository", "owner").distinct()
    return pairs.groupBy("hash").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    base=BASE_PATTERNS,
    owned=OWNED_PATTERNS,
    max_owners: int = 1,
) -> DataFrame:
    """The credentials in every document: ``doc_id``, ``base_spans``, ``spans``, ``n_live`` and ``n_example``.

    ``spans`` are sorted by start, then in the order of the patterns. Each has ``kind``, ``start``, ``end``,
    ``rank`` (the pattern's number), ``n_repositories``, ``n_owners`` and ``live``, which holds where
    at most ``max_owners`` owners have the value. Matches of the ``base`` patterns are always reported, and
    those of ``owned`` patterns only if they are live. ``base_spans`` has the former alone.

    A null or empty text has no spans. Documents without a repository or owner count as those of
    one unnamed one. Rows that are equal in id and text give one row each. An empty table gives none.
    """
    patterns = [*base, *owned]
    text = text_or_empty(F.col("text"))
    rank = F.create_map(*[x for i, p in enumerate(patterns) for x in (F.lit(p.kind), F.lit(i))])
    owned_kinds = [p.kind for p in owned]
    keyed = docs.select(
        "doc_id",
        row_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        text.alias("text"),
    )
    candidates = keyed.select(
        "key",
        "repository",
        "owner",
        F.explode_outer(F.flatten(F.array_compact(F.array(*[find_spans(F.col("text"), p) for p in patterns])))).alias("span"),
    ).where("span is not null").select("key", "repository", "owner", "span.*")
    # Equal rows find the same spans, so the spans are kept once for each key.
    judged = (
        candidates.join(ownership(candidates), "hash")
        .withColumn("live", F.col("n_owners") <= max_owners)
        .where(F.col("live") | ~F.col("kind").isin(owned_kinds))
        .withColumn("rank", rank[F.col("kind")])
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end", "kind", "n_repositories", "n_owners", "live"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    found = keyed.select("doc_id", "key").join(judged, "key", "left").withColumn("spans", F.coalesce("spans", none))
    return found.select(
        "doc_id",
        F.filter("spans", lambda s: ~s["kind"].isin(owned_kinds)).alias("base_spans"),
        "spans",
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_example"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
