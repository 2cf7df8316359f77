import random
from collections import Counter, defaultdict

from mastline.llm.lines import WHITE, document_lines, drop_boilerplate


def brute_force(rows, ratio=0.01, fewest=5):
    pages = defaultdict(dict)
    for _, host, text in rows:
        if text is not None:
            pages[host][text] = {s.strip(WHITE) for s in text.split("\n")} - {""}

    def frequent(pages):
        holding = Counter((h, s) for h, texts in pages.items() for lines in texts.values() for s in lines)
        return {k for k, n in holding.items() if n >= fewest and n > ratio * len(pages[k[0]])}

    often, size = frequent(pages), lambda lines: sum(map(len, lines))
    drop = frequent({h: {t: lines for t, lines in texts.items() if 2 * size(s for s in lines if (h, s) in often) <= size(lines)}
                     for h, texts in pages.items()})
    keep = lambda host, text: [s for s in text.split("\n") if (host, s.strip(WHITE)) not in drop]
    return sorted((i, None if t is None else "\n".join(keep(h, t)), 0 if t is None else len(t.split("\n")) - len(keep(h, t)))
                  for i, h, t in rows)


def test_equals_brute_force(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        lines = [f"line {rng.randint(0, 4000)}" for _ in range(rng.randint(1, 6))]
        lines += [s for s, p in (("© site", .5), ("  menu  ", .15), ("\tmenu\r", .05), ("rare", .03), ("", .3)) if rng.random() < p]
        rng.shuffle(lines)
        rows.append((i, rng.choice(["a", "a", "b", None]), "\n".join(lines)))
    rows += [(700 + i, "a", "copied page\nwith two lines") for i in range(200)]
    rows += [(900, "a", None), (901, "a", ""), (902, "new", "only\npage"), (902, "new", "only\npage")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = drop_boilerplate(frame, "source").select("doc_id", "text", "n_dropped").collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows) or \
        sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))
    assert sum(r.n_dropped for r in got) > 200


def test_lines_on_a_few_hundredths_of_a_host(spark):
    rows = [(i, "a", f"text of its own, number {i}" + "\nAll rights reserved" * (i % 25 == 0) + "\nrare" * (i % 250 == 0))
            for i in range(1000)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), "source").collect()
    assert not any("reserved" in r.text for r in got) and sum("rare" in r.text for r in got) == 4


def test_near_copies_keep_their_text(spark):
    """A fifth of the source are copies of one article, each with another line edited."""
    article = [f"Sentence {k} of an article that many pages copy." for k in range(12)]
    rows = [(i, "a", "\n".join([*article[:i % 12], f"Edited sentence {i}.", *article[i % 12 + 1:], "Contact us"])) for i in range(40)]
    rows += [(i, "a", f"A page with text of its own, number {i}.\nContact us") for i in range(40, 200)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), "source").collect()
    assert {r.doc_id: r.text for r in got} == {i: t.removesuffix("\nContact us") for i, _, t in rows}


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], "source string, text string"), "source").count() == 0


def test_documents(spark, sf01):
    rows = spark.read.parquet(sf01 + "/documents.parquet").select("doc_id", "source", "text").collect()
    got = document_lines(spark, sf01).select("doc_id", "text", "n_dropped").collect()
    assert sorted(tuple(r) for r in got) == brute_force([tuple(r) for r in rows])
