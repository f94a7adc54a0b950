import math
import random

from farebook.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string, template string"


def test_rules_hosts_and_paths(spark):
    # made-up addresses
    urls = {
        "http://A.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://b.org/es/x#top": ("b.org", "/es/x", "org/", "allow"),
        "https://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "https://example.org/en/29/": ("example.org", "/en/29/", "org/", "allow"),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "https://x.com/de/1://2": ("x.com", "/de/1://2", "com/de/", "block"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?a=/es/": ("example.org", "", None, "allow"),
        "HTTP://": ("", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "https://x.com/FR/" + "a/" * 5000: ("x.com", "/FR/" + "a/" * 5000, None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(urls)] + [(None, None, None), (0, next(iter(urls)), "x")]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(r.host, r.path, r.rule, r.verdict) for r in got} == set(urls.values())
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_learn_from_rules(spark):
    rules = {"a.net/shop/1": "block", "a.net/shop/2": "block", "a.net/news/1": "allow"}
    rows = [(i, f"http://a.net/{part}/{i}", None) for part in ("shop", "news") for i in range(100, 400)]
    got = {(r.template, r.rule is None, r.verdict) for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert got == {("/shop/*/", True, "block"), ("/shop/*/", False, "block"), ("/news/*/", True, "allow"), ("/news/*/", False, "allow")}


def test_nothing_is_blocked_without_labels_of_its_own(spark):
    # made-up hosts with blocked /de/ pages and unlabelled /en/ pages
    sizes = {"a.com": (8, 50), "b.com": (6, 1), "c.com": (300, 40), "d.com": (20, 400)}
    urls = [f"http://{host}/{part}/{page}{i}" for host, both in sizes.items() for part, n in zip(("de", "en"), both, strict=True) for i in range(n) for page in ("", "p")]
    urls += [f"http://b2.com/{part}/x" for part in ["de"] * 6 + ["en"]]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {(r.path[:4], r.verdict) for r in got} == {("/de/", "block"), ("/en/", "allow")}


def template_of_each(pages, variety=0.2, spread=3.0, strength=10.0, reject=0.8):
    """The template and the method's verdict for each page of one host, by plain recursion.

    `pages` maps an id to (segments, source of its label, whether it is bad)."""

    def counts(ids, source):
        own = [pages[i][2] for i in ids if pages[i][1] == source]
        return len(own), sum(own)

    def smoothed(ids, source):
        weight = {"rules": strength, "words": 2}[source]
        (n, bad), (all_n, all_bad) = counts(ids, source), counts(pages, source)
        return n and bad / n >= reject and (bad + strength * (all_bad + weight / 2) / (all_n + weight)) / (n + strength) >= reject

    def alike(ids, others):
        for source in ("rules", "words"):
            (n, bad), (m, other) = counts(ids, source), counts(others, source)
            if n + m and not (n and m):
                return False
            if n:
                p = (bad + other) / (n + m)
                if abs(bad / n - other / m) > spread * math.sqrt(p * (1 - p) * (1 / n + 1 / m)):
                    return False
        return True

    def divide(ids, template, level):
        branches, named = {}, {}
        for i in ids:
            branches.setdefault("".join(pages[i][0][level : level + 1]), []).append(i)
        for segment, own in branches.items():
            free = len(own) <= 1 / variety <= len(branches) and len(branches) > variety * len(ids)
            wild = segment and (segment.isdigit() or free or alike(own, [i for i in ids if i not in own]))
            named.setdefault("*" if wild else segment, []).extend(own)
        for name, own in named.items():
            deeper = name != "" and max(len(pages[i][0]) for i in own) > level + 1
            if deeper and len({pages[i][1:] for i in own}) > 1 and any(pages[i][1] == "words" for i in own):
                yield from divide(own, f"{template}/{name}", level + 1)
            else:
                ending = "" if name == "" else "/**" if deeper else "/"
                verdict = "block" if any(smoothed(own, source) for source in ("rules", "words")) else "allow"
                yield from ((i, (f"{template}/{name}{ending}", verdict)) for i in own)

    return dict(divide(list(pages), "", 0))


def test_templates_equal_a_plain_recursion(spark):
    """Made-up hosts with telling words on some branches, up to six levels deep."""
    rng = random.Random(3)
    rules = {"net/a/b/": "block", "net/c/": "allow"}
    urls, expected = [], {}
    for host in range(12):
        pages, share = {}, rng.choice((0.05, 0.95))
        for _ in range(rng.choice((3, 30, 150))):
            parts = [rng.choice("abcde"[: rng.randrange(2, 6)]) for _ in range(rng.randrange(1, 6))]
            bad = rng.random() < (0.05 if parts[0] == "b" else share)
            parts += [rng.choice(("casino-x", "free-bets")) if bad else str(rng.randrange(900))]
            path = "/" + "/".join(parts)
            rule = next((r for r in rules if path.startswith(r[3:])), None)
            pages[len(urls)] = (parts, "rules" if rule else "words", rules[rule] == "block" if rule else bad)
            urls.append((len(urls), f"http://h{host}.net{path}"))
        expected |= template_of_each(pages)
    got = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    assert {r.page_id: r.template for r in got} == {i: template for i, (template, _) in expected.items()}
    assert {r.page_id: r.verdict for r in got if not r.rule} == {r.page_id: expected[r.page_id][1] for r in got if not r.rule}
    assert {r.verdict for r in got if not r.rule} == {"allow", "block"}


def test_words_decide_by_template_not_by_page(spark):
    """A clean page of a branch full of telling words goes; a telling word on a clean branch stays. Made-up addresses."""
    urls = [f"http://a.net/{part}/{name}{i}" for part, name in (("win", "casino-"), ("news", "town-")) for i in range(60)]
    urls += ["http://a.net/win/x", "http://a.net/news/casino-closed", *(f"http://www.free-bets.net/{i}" for i in range(4))]
    got = {r.path: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert {path for path, verdict in got.items() if verdict == "block"} == {path for path in got if not path.startswith("/news/")}
