"""Judge page addresses by rules, and where none fits by what is known of similar addresses.

The paths of each host form a tree of templates. On every level, segments that vary freely become
the wildcard `*`, and so do branches whose share of bad addresses does not differ from that of their
siblings. Only branches that hold different kinds of addresses are divided further, however deep. A
template is rejected if the share of bad ones among its labelled addresses is high, also once smoothed.

Labels come from two sources, each compared for itself: the rules speak of the addresses that they fit,
and telling words (of gambling, adult or spam sites) of all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.components import checkpointed
from farebook.sources.tables import read_table

#: A rule's host (with all its subdomains) and the start of the path, and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words that mark an address as one of a gambling, adult, pharmacy, advertising or spam site.
WORDS = (
    "ads adult adserver bet bets betting casino casinos cialis escort escorts gambling jackpot lottery nude pills poker"
    " porn porno roulette sex slots spam torrent torrents viagra warez xxx"
).split()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of an address; both empty without `://`."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substr(url, scheme + F.lit(3))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    words: list[str] = WORDS,
    variety: float = 0.2,
    spread: float = 3.0,
    strength: float = 10.0,
    reject: float = 0.8,
) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` of every page.

    An address that a rule fits is labelled by it; any other is bad if one of `words` stands in it as a
    whole word, and clean if not. A segment is variable if it is a number, or if it has at most
    1 / `variety` addresses and its siblings have that many values and more than `variety` for each
    address. A branch is merged with its siblings if, for each source of labels that they have, both
    sides have some and the shares of bad ones lie within `spread` standard errors. Templates end in `/`
    where nothing follows and in `/**` where the rest makes no difference.

    `purity` is the share of bad ones among a template's labels, drawn towards its host's by `strength`
    addresses, and that towards one half: by `strength` addresses for the labels of rules, which speak of
    other addresses than those to judge, and by two for those of words. The greater of both counts. The
    verdict is block if for one source both the share itself and the smoothed one reach `reject`.

    Each row is judged by itself, also with a null or repeated id; null addresses have an empty host
    and path and are allowed. An empty table gives no rows."""
    host, path = host_and_path(F.col("url"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    telling = F.concat("host", "path").rlike(rf"(?i)(?<![a-z0-9])({'|'.join(words)})(?![a-z0-9])")
    opened = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", rule)
        .withColumn("ruled", verdicts[F.col("rule")])
        .withColumn("bad", F.coalesce(F.col("ruled") == "block", telling))
        .withColumn("template", F.lit(""))
    )
    fits = F.col("ruled").isNotNull()
    sources = {"rules": (fits, strength), "words": (~fits, 2.0)}
    counts = [F.count_if(own & more).alias(f"{source}_{name}") for source, (own, _) in sources.items() for name, more in (("all", F.lit(True)), ("bad", F.col("bad")))]
    names = [f"{source}_{name}" for source in sources for name in ("all", "bad")]
    host_purity = [((F.col(f"{s}_bad") + weight / 2) / (F.col(f"{s}_all") + weight)).alias(f"{s}_host") for s, (_, weight) in sources.items()]
    hosts = opened.groupBy("host").agg(*counts).select("host", *host_purity)

    closed, level = [], 0
    while True:
        segments = F.split(F.regexp_replace("path", "^/", ""), "/")
        rows = opened.withColumn("segment", F.coalesce(F.get(segments, F.lit(level)), F.lit("")))
        branch = ["host", "template", "segment"]
        branches = rows.groupBy(branch).agg(F.count(F.lit(1)).alias("n"), F.max(F.size(segments)).alias("depth"), *counts)
        parents = branches.groupBy("host", "template").agg(F.count(F.lit(1)).alias("values"), *(F.sum(c).alias(f"with_{c}") for c in ["n", *names]))
        alike = F.lit(True)
        for source in sources:
            own, bad, total, total_bad = (F.col(f"{at}{source}_{name}") for at in ("", "with_") for name in ("all", "bad"))
            pooled = F.try_divide(total_bad, total)
            error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), own) + F.try_divide(F.lit(1), total - own)))
            near = F.abs(F.try_divide(bad, own) - F.try_divide(total_bad - bad, total - own)) <= spread * error
            alike &= (total == 0) | F.coalesce(near, F.lit(False))
        free = (F.col("n") * variety <= 1) & (F.col("values") * variety >= 1) & (F.col("values") > variety * F.col("with_n"))
        varies = F.col("segment").rlike(r"^[0-9]+(\.[a-z]+)?$") | free
        named = branches.join(parents, ["host", "template"]).withColumn("name", F.when(F.col("segment") == "", "").when(varies | alike, "*").otherwise(F.col("segment")))

        templates = named.groupBy("host", "template", "name").agg(F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in names)).join(hosts, "host")
        kinds = sum(((F.col(c) > 0).cast("int") for c in ("rules_bad", "words_bad")), F.lit(0))
        kinds += sum(((F.col(f"{s}_all") > F.col(f"{s}_bad")).cast("int") for s in sources), F.lit(0))
        deeper = (F.col("depth") > level + 1) & (F.col("name") != "")
        purity = {s: (F.col(f"{s}_bad") + strength * F.col(f"{s}_host")) / (F.col(f"{s}_all") + strength) for s in sources}
        rejected = [(F.col(f"{s}_all") > 0) & (F.col(f"{s}_bad") >= reject * F.col(f"{s}_all")) & (purity[s] >= reject) for s in sources]
        known = [F.when(F.col(f"{s}_all") > 0, purity[s]) for s in sources]
        templates = templates.select(
            "host", "template", "name", F.greatest(*known).alias("purity"), (rejected[0] | rejected[1]).alias("rejected"),
            deeper.alias("deeper"), (deeper & (kinds > 1) & (F.col("words_all") > 0)).alias("open"),
        )
        judged = named.select(*branch, "name").join(templates, ["host", "template", "name"])
        ending = F.when(F.col("open") | (F.col("name") == ""), "").when(F.col("deeper"), "/**").otherwise("/")
        rows = rows.join(judged, branch).withColumn("template", F.concat("template", F.lit("/"), "name", ending))
        rows = checkpointed(rows.drop("segment", "name", "deeper"))
        closed.append(rows.where("not open"))
        opened = rows.where("open").drop("purity", "rejected", "open")
        if opened.isEmpty():
            break
        level += 1

    verdict = F.coalesce("ruled", F.when(F.col("rejected") & (F.col("host") != ""), "block").otherwise("allow"))
    return reduce(DataFrame.unionByName, closed).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every row of `pages`."""
    return judge_urls(read_table(spark, folder, "pages"))
