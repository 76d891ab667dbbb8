"""Web pages allowed or blocked by their address: editorial rules first, then the reputation of the host.

A host's reputation is the share of its pages that were blocked. Most hosts have
few judged pages or none, so the share is shrunk towards that of the registered
domain, the domain's towards that of the suffix, and the suffix's towards that of
all pages. Each level's beta prior takes its strength from how much the shares of
that level really differ. A host is blocked only when its share is above the limit
with the wanted certainty, so hosts that nothing is known about stay allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

#: Groups with more than this share of the rows are few enough to broadcast: fewer than a thousand.
HOT_SHARE = 1 / 1000
#: Second-level labels under which countries register domains, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty if the address is null or holds no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group) for group in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def split_host(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix: ``example.co.uk`` and ``co.uk``. Numeric addresses belong to themselves."""
    name = F.regexp_replace(host, r":\d*$", "")
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    public = rf"(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]*)$"
    domain = F.regexp_extract(name, rf"[^.]+\.{public}", 0)
    return (F.when(numeric | (domain == ""), name).otherwise(domain),
            F.when(numeric, "").when(domain == "", name).otherwise(F.regexp_replace(domain, r"^[^.]+\.", "")))


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is (verdict, host and path): ``("block", "example.org/es/")`` fits all pages of example.org and
    its subdomains whose path starts with ``/es/``. Rules are a short editorial list that becomes one expression.
    """
    rule = verdict = F.lit(None).cast("string")
    for judged, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def shrink(groups: DataFrame, parent: Column) -> DataFrame:
    """Add the blocked share of every group, shrunk towards ``parent``, and the pages that the share rests on.

    ``rho`` is the correlation of two pages of one group, estimated over all groups from how far the counts
    stray beyond chance; a beta prior worth ``1 / rho - 1`` pages has the same spread.
    """
    stray = (F.col("blocked") - F.col("judged") * parent) ** 2 - F.col("judged") * parent * (1 - parent)
    pairs = F.col("judged") * (F.col("judged") - 1) * parent * (1 - parent)
    rho = groups.agg(F.try_divide(F.sum(stray), F.sum(pairs))).first()[0]
    weight = 1 / min(max(0.5 if rho is None else rho, 0.001), 0.5) - 1
    return (groups.withColumn("strength", F.col("judged") + weight)
            .withColumn("share", (F.col("blocked") + weight * parent) / F.col("strength")))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner join of rows with the table of their groups, whose column ``members`` tells the rows of each.

    Groups too large for one task are fewer than a thousand and reach the rows by broadcast.
    """
    hot = F.broadcast(groups.where(F.col("members") > HOT_SHARE * n_rows).drop("members"))
    cold = groups.where(F.col("members") <= HOT_SHARE * n_rows).drop("members")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))


def host_reputation(pages: DataFrame, certainty: float = 1.645) -> DataFrame:
    """(host, members, bound) from pages with a host and a verdict, null where nobody judged the page.

    ``bound`` is the least blocked share that is credible: the posterior mean less ``certainty`` deviations.
    """
    domain, suffix = split_host(F.col("host"))
    hosts = materialise(pages.groupBy("host").agg(
        F.count("*").alias("members"), F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
        .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    add_up = [F.count("*").alias("members"), F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")]
    domains = materialise(hosts.groupBy("domain", "suffix").agg(*add_up), "domains")
    suffixes = materialise(domains.groupBy("suffix").agg(*add_up), "suffixes")
    judged, blocked = suffixes.agg(F.coalesce(F.sum("judged"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    shares = shrink(suffixes, F.lit((blocked + 1) / (judged + 2))).select("suffix", "members", F.col("share").alias("parent"))
    for groups, above, key in ((domains, "suffix", "domain"), (hosts, "domain", "host")):
        joined = materialise(join_groups(groups, shares, above, groups.count()), "reputation")
        rated = shrink(joined, F.col("parent"))
        shares = rated.select(key, "members", F.col("share").alias("parent"), "strength")
        if key == "domain":
            shares = shares.drop("strength")
    deviation = F.sqrt(F.col("parent") * (1 - F.col("parent")) / (F.col("strength") + 1))
    return shares.select("host", "members", (F.col("parent") - certainty * deviation).alias("bound"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                limit: float = 0.5) -> DataFrame:
    """(id, host, path, rule, verdict) for every page: the verdict of its longest rule, else that of its host's reputation.

    The pages that rules judge are the outcomes which reputations are learned from. A page
    without a readable address has an empty host, which is judged like any other. Repeated rows
    are judged alike, and other columns of ``pages`` are ignored. An empty table gives no rows.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict})
    hosts = materialise(host_reputation(rows).withColumn("reputation", F.when(F.col("bound") > limit, "block").otherwise("allow"))
                        .drop("bound"), "host-verdicts")
    n_rows = hosts.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    open_rows = join_groups(rows.where("rule is null"), hosts, "host", n_rows).withColumn("verdict", F.col("reputation")).drop("reputation")
    return rows.where("rule is not null").unionByName(open_rows).withColumnRenamed("id", id_col)
