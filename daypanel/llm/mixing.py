"""Mix documents so that their domains reach target weights.

Domains are soft: a naive Bayes classifier fitted to a labelled table gives each document a
probability for each domain. A document's rate says how often it is to be used. The rates
are fitted by projected gradient descent, so that the expected tokens of each domain match the
targets with rates between 0 and a maximum.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import row_key, stored, text_or_empty, words

#: Each domain counts as if it had so many more documents, which are like all others. So a domain of few documents
#: doesn't seem to have what none of them shows, and no feature alone decides.
ALIKE = 20


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens``, its number of words, and ``features``, what its text shows to the classifier.

    These are the distinct words, and how common symbols, capitals and repeats are. The latter are written as words
    such as ``#symbols=3``, which no text can hold.
    """
    length = F.length("text") + 20

    def level(name: str, share: Column) -> Column:
        return F.concat(F.lit(f"#{name}="), F.least(F.floor(F.sqrt(share) * 12), F.lit(11)).cast("string"))

    def share_of(characters: str) -> Column:
        return (F.length("text") - F.length(F.translate("text", characters, ""))) / length

    # Each column is used more than once by the next, so that Spark keeps the steps apart and computes it once.
    return (
        docs.withColumn("text", text_or_empty(F.col("text")))
        .withColumn("features", words(F.col("text")))
        .withColumn("tokens", F.size("features").cast("long"))
        .withColumn("features", F.array_distinct("features"))
        .withColumn(
            "features",
            F.concat(
                "features",
                F.array(
                    level("symbols", share_of("#*$%&|<>!")),
                    level("capitals", share_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
                    level("repeats", 1 - F.size("features") / F.greatest("tokens", F.lit(1))),
                ),
            ),
        )
    )


def fit_domains(docs: DataFrame, labels: DataFrame, max_labels: int, max_features: int) -> tuple[dict[str, float], dict[str, list[float]]]:
    """For each domain the log probability of having none of the telling features, and what each feature adds to it.

    ``labels`` has ``doc_id`` and ``domain``. Only labels of documents in ``docs`` count: others say nothing about how
    common a domain is there. A domain without any such document has probability 0. ``max_labels`` are used at most, chosen
    by a hash of the id, and the ``max_features`` features that tell the domains apart best are kept; only those reach the driver.
    """
    named = labels.where("domain is not null")
    names = sorted(r["domain"] for r in named.select("domain").distinct().collect())
    present = named.dropDuplicates(["doc_id"]).join(docs.select("doc_id"), "doc_id", "left_semi")
    bounded = stored(present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels), "labels")
    sizes = {r["domain"]: r["n"] for r in bounded.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}, {}
    known = F.broadcast(bounded.select(F.col("doc_id").alias("label_id"), "domain"))
    seen = with_features(docs.join(known, F.col("doc_id") == F.col("label_id")).select("domain", "text"))
    domains, total = sorted(sizes), sum(sizes.values())
    # A document that stands in several rows must not push a count above the number of labels.
    counts = [F.least(F.count(F.when(F.col("domain") == d, 1)), F.lit(sizes[d])).alias(d) for d in domains]
    table = seen.select("domain", F.explode_outer("features").alias("feature")).groupBy("feature").agg(*counts)
    every = reduce(lambda a, b: a + b, [F.col(f"`{d}`") for d in domains])
    usual = (every + 0.5) / (total + 1.0)
    rate = {d: (F.col(f"`{d}`") + ALIKE * usual) / (sizes[d] + ALIKE) for d in domains}
    elsewhere = {d: (every - F.col(f"`{d}`") + ALIKE * usual) / (total - sizes[d] + ALIKE) for d in domains}
    # A feature tells much if many documents of a domain have it and few others. One that is only a little more common
    # there, as the usual words of a language are, comes with many like it, which would count as so many proofs.
    # What a single document has may be chance.
    telling = F.greatest(*[F.when(F.col(f"`{d}`") > 1, rate[d] * (F.log(rate[d] / elsewhere[d]) - 1)) for d in domains], F.lit(0.0))
    rates = F.array(*[rate[d] for d in domains])
    rows = table.select("feature", rates.alias("rates")).where(telling > 0).orderBy(telling.desc(), "feature").limit(max_features).collect()
    absent = {d: math.log(sizes[d] / total) + sum(math.log(1 - r["rates"][i]) for r in rows) for i, d in enumerate(domains)}
    odds = {r["feature"]: dict(zip(domains, (math.log(p / (1 - p)) for p in r["rates"]))) for r in rows}
    return {d: absent.get(d, -math.inf) for d in names}, {f: [o.get(d, 0.0) for d in names] for f, o in odds.items()}


def with_domains(docs: DataFrame, priors: dict[str, float], odds: dict[str, list[float]]) -> DataFrame:
    """The ids and keys of ``docs`` with ``tokens`` and ``posteriors``, by domain in the order of ``priors``."""
    table = F.create_map(*[x for f, o in odds.items() for x in (F.lit(f), F.array(*map(F.lit, o)))])
    table = table.cast("map<string,array<double>>")
    present = F.array_intersect("features", F.array(*map(F.lit, odds)).cast("array<string>"))
    told = F.transform(present, lambda f: table[f])
    start = F.array(*map(F.lit, priors.values()))
    scores = F.aggregate(told, start, lambda s, o: F.zip_with(s, o, lambda a, b: a + b))
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    return (
        with_features(rows)
        .select("doc_id", "key", "tokens", scores.alias("posteriors"))
        .withColumn("posteriors", F.transform("posteriors", lambda s: F.exp(s - F.array_max("posteriors"))))
        .withColumn("posteriors", F.transform("posteriors", lambda e: e / F.aggregate("posteriors", F.lit(0.0), lambda a, b: a + b)))
    )


def rate(steps: list[list[float]], max_rate: float) -> Column:
    """A document's rate after the given steps: each takes off its expected excess and returns to the bounds."""
    if not steps:
        return F.lit(min(1.0, max_rate))
    taken = F.array(*[F.array(*map(F.lit, s)) for s in steps])

    def step(r: Column, excess: Column) -> Column:
        off = F.aggregate(F.zip_with("posteriors", excess, lambda p, e: p * e), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.least(r - off, F.lit(max_rate)), F.lit(0.0))

    return F.aggregate(taken, F.lit(min(1.0, max_rate)), step)


def domain_tokens(known: DataFrame, domains: int) -> DataFrame:
    """The tokens of all documents by their posteriors: those of nearly equal ones are added up, with their mean posteriors."""
    alike = F.transform("posteriors", lambda p: F.round(p, 3))
    means = F.array(*[F.try_divide(F.sum(F.col("tokens") * F.col("posteriors")[k]), F.sum("tokens")) for k in range(domains)])
    return known.where("tokens > 0").groupBy(alike).agg(F.sum("tokens").alias("tokens"), means.alias("posteriors")).select("tokens", "posteriors")


def fit_rates(domains: DataFrame, targets: list[float], max_rate: float, tolerance: float = 5e-4, most_steps: int = 60) -> list[list[float]]:
    """The steps that bring each domain's expected tokens to its share in ``targets``.

    All documents are in use at first. Each step takes from every domain what it has above its share of the tokens in use, and gives it
    what it lacks, so the total shrinks only as far as the shares need. Domains that have no documents have no share. The squared misses are
    divided by the domain's tokens, and documents weigh as much as their tokens, which keeps full steps from overshooting. The fit ends
    when all shares are within ``tolerance``, or when steps hardly change them any longer, which happens where a little of a domain is expected in
    nearly every document; ``reached_shares`` shows what came of it. ``domains`` has the tokens of all documents by their posteriors; a number for each domain reaches the driver.
    """

    def totals(steps: list[list[float]]) -> list[float]:
        used = F.col("tokens") * rate(steps, max_rate)
        row = domains.agg(*[F.sum(used * F.col("posteriors")[k]) for k in range(len(targets))]).first()
        return [x or 0.0 for x in row]

    steps: list[list[float]] = []
    now = totals(steps)
    present = now
    shared = sum(t for t, p in zip(targets, present) if p)
    wanted = [t / shared if p and shared else 0.0 for t, p in zip(targets, present)]
    while len(steps) < most_steps:
        total = sum(now)
        excess = [n - w * total for n, w in zip(now, wanted)]
        if all(abs(x) <= tolerance * total for x in excess):
            break
        steps.append([x / p if p else 0.0 for x, p in zip(excess, present)])
        before, now = now, totals(steps)
        if all(abs(n - b) <= tolerance / 100 * total for n, b in zip(now, before)):
            break
    return steps


def mix_domains(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    max_rate: float = 1.0,
    max_labels: int = 8_000,
    max_features: int = 128,
) -> DataFrame:
    """How often to use every document: ``doc_id``, ``key``, ``tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``labels`` has ``doc_id`` and ``domain``, and ``targets`` the share of tokens for each domain; a domain without a
    target gets none. ``posteriors`` are in the order of the domains' names. ``copies`` is the rate rounded up or down
    at random, by ``key``, a hash of id and text, so that sums are right on average.

    A null or empty text has no tokens, and its rate follows from its posteriors alone. Equal rows get a row
    each with equal copies. Without labels each document is used once. An empty table gives no rows. The texts are read once
    for the labelled documents and once for all, and none is shuffled.
    """
    absent, odds = fit_domains(docs.select("doc_id", "text"), labels, max_labels, max_features)
    known = stored(with_domains(docs, absent or {"": 0.0}, odds), "domains")
    steps = []
    if absent:
        shares = [targets.get(d, 0.0) / sum(targets.values()) for d in absent]
        steps = fit_rates(stored(domain_tokens(known, len(shares)), "domain-tokens"), shares, max_rate)
    draw = F.shiftrightunsigned("key", 11) / F.lit(float(2**53))
    return known.withColumn("rate", rate(steps, max_rate)).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def reached_shares(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``domain``, ``target`` and ``reached``: the share of the expected tokens that each domain should have, and the one that it has.

    ``targets`` has to name the domains of the labels that ``mixed`` was made with.
    """
    used = F.col("tokens") * F.col("rate")
    names = sorted(targets)
    shares = [F.struct(F.lit(d).alias("domain"), F.lit(targets[d] / sum(targets.values())).alias("target"), F.try_divide(F.sum(used * F.get("posteriors", F.lit(i))), F.sum(used)).alias("reached")) for i, d in enumerate(names)]
    return mixed.agg(F.array(*shares).alias("shares")).select(F.explode("shares").alias("s")).select("s.*")


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``mixed`` says. Only documents that aren't used exactly once take part in the join."""
    changed = mixed.where("copies != 1").select(F.col("key").alias("mix_key"), F.col("copies").alias("mix_copies")).distinct()
    # The documents' own columns stay in one field, so that no name can clash.
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    joined = whole.join(changed, row_key(F.col("row.doc_id"), F.col("row.text")) == F.col("mix_key"), "left")
    uses = F.sequence(F.lit(1), F.coalesce("mix_copies", F.lit(1)))
    return joined.where("mix_copies is null or mix_copies > 0").select("row", F.explode(uses)).select("row.*")
