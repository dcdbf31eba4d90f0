"""Allowing and blocking URLs by rules on their host and path, in built-in operations only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.prefix_join import with_matching_rules
from tillworks.llm.rows import wrap_rows, unwrap_rows
from tillworks.operators.joins import join_lookup
from tillworks.storage.scratch import materialize, scratch_job

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Every row with its ``url``'s ``host`` and ``path``, the deciding ``rule`` and a ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lower-cased, and
    the path from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, ``path`` and ``verdict``, and may be as large as the pages. A rule
    fits its host and all subdomains where the path starts with its own. The longest rule, written
    as host and path, decides; at equal length the one with the longer host, and ``block`` where a
    rule is listed with both verdicts. A null rule path fits every path, and a rule without a host
    or a known verdict is ignored. Where none fits, ``rule`` is null and the verdict is ``default``.

    URLs may be of any length and either table may be empty. Repeated rows stay, and other columns
    are kept unless they have a result's name.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    located = wrap_rows(pages, host=_lowercase_ascii(host), path=path)
    with scratch_job(pages.sparkSession) as finish:
        places = materialize(located.select("host", "path").distinct())
        decided = finish(
            _find_most_specific_rules(places, materialize(_normalize_rules(rules)))
        )
    return unwrap_rows(
        join_lookup(located, decided, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.lit(default)),
    )


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_domain(host: Column) -> Column:
    """The labels reversed, ``net.example.www.``, so that a domain is a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _domain_path_key() -> Column:
    """A key in which a path is a prefix only of paths of the same domain. No host holds a ``?``."""
    return F.concat("domain", F.lit("?"), "path")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lowercase_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    usable = rules.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    once = usable.groupBy(host.alias("host"), path.alias("path"))
    return once.agg(F.max("verdict").alias("verdict")).select(
        _reverse_domain(F.col("host")).alias("domain"),
        "path",
        F.struct(F.concat("host", "path").alias("name"), "verdict").alias("rule"),
    )


def _find_most_specific_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """One sweep finds the ruled domains above each host, and a second the paths within those."""
    hosts = (
        places.select("host")
        .distinct()
        .withColumn("key", _reverse_domain(F.col("host")))
    )
    domains = rules.select(
        F.col("domain").alias("key"), F.col("domain").alias("rule")
    ).distinct()
    above = with_matching_rules(hosts, domains).select(
        "host", F.explode("stack").alias("domain")
    )

    probes = join_lookup(places, above, ["host"]).withColumn("key", _domain_path_key())
    fitted = with_matching_rules(probes, rules.withColumn("key", _domain_path_key()))
    innermost = fitted.filter(F.size("stack") > 0).withColumn(
        "rule", F.element_at("stack", -1)
    )
    longest = F.max_by("rule", F.struct(F.length("rule.name"), F.length("domain")))
    return innermost.groupBy("host", "path").agg(longest.alias("rule"))
