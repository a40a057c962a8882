"""Duplicate, leak, quality and privacy operators against brute force. All texts, pages and personal data are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.llm import decontamination, near_vectors, pseudonyms, quality, repeats, shingle_join, wrappers
from moodline.llm.components import connected_components

DRAW = random.Random(4)


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def groups(n: int, linked) -> list[int]:
    """The smallest member that each of ``n`` rows can reach."""
    smallest = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components(spark):
    links = [(DRAW.randrange(200), DRAW.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(200, 230)]
    expected = groups(231, links)
    found = connected_components(frame(spark, links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {x: expected[x] for a, b in links if a != b for x in (a, b)}


def test_repeated_passages(spark):
    text = lambda n: "".join(DRAW.choices("abcdefgh é", k=n))
    shared = [text(DRAW.randint(90, 400)) for _ in range(5)]
    rows = [(i, text(DRAW.randint(0, 200)) + DRAW.choice(shared)[DRAW.randint(0, 40):] + text(30)) for i in range(80)]
    rows += [(80, "a" * 300), (81, "ab" * 300), (82, None), (83, ""), (84, text(99)), (85, shared[0] * 3), (86, rows[3][1])]
    seen, expected = set(), []
    for key, value in rows:
        data = (value or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((key, len(data), len(data) - len(kept), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest()))
    found = repeats.remove_repeats(frame(spark, rows).repartition(7)).drop("spans").collect()
    assert sorted(map(tuple, found)) == expected
    found = repeats.remove_repeats(frame(spark, rows).repartition(7), frequent=1).drop("spans").collect()
    assert sorted(map(tuple, found)) == expected


def test_texts_of_many_documents_are_not_sorted_to_cut_them(spark):
    docs = frame(spark, [(1, 2, "a")], "key long, crc long, text string")
    found = frame(spark, [(1, 2, [0, 1])], "key long, crc long, spans array<long>")
    for how in ("inner", "left"):
        joined = repeats._with(docs, found, how, broadcast_rows=0)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert joined.collect() == [(1, 2, "a", [0, 1])]


def test_open_runs_travel_as_text(spark):
    """Every start of a run that may be repeated costs a few bytes, not a record of its own."""
    docs = spark.createDataFrame([(1, 2, "x" * 300, [(10, 40, 7)])],
                                 f"key long, crc long, {repeats.TEXT} string, open array<struct<start: long, stop: long, low: long>>")
    assert repeats._cut_out(docs).collect() == [(1, 2, 7, 10, b"x" * 129)]


def test_similar_texts(spark):
    vocabulary, rows = [f"w{i}" for i in range(900)], []
    for size in (1, 2, 3, 9, 12, 14, 22, 40, 90, 300):
        base = DRAW.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3):
            words = list(base)
            for _ in range(edits):
                words[DRAW.randrange(size)] = DRAW.choice(vocabulary)
            rows.append((len(rows), " \n".join(words).upper() if edits == 0 else " ".join(words)))
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 90 * len(a | b)]
    found = shingle_join.similar_texts(frame(spark, rows)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(s), g) for (i, s), g in zip(enumerate(sets), groups(len(rows), links))]
    assert shingle_join.similar_texts(frame(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_of_any_sizes_share_a_key(percent):
    draw = np.random.default_rng(5)
    for size in [*range(1, 130), 200, 500, 1200]:
        most = size * (100 - percent) // percent
        for added in {0, 1, most // 2, most - 1, most} & {*range(1, most + 1)} | {0}:
            for _ in range(5):
                # What is left of the difference allowed is taken from the smaller set.
                grams = draw.integers(0, 1 << 64, size + added, np.uint64, endpoint=False)
                gone = max(g for g in range(size + 1) if 100 * (size - g) >= percent * (size + added))
                a, b = np.sort(grams[:size]), np.sort(grams[gone:])
                if gone or added:
                    assert np.intersect1d(*(shingle_join.candidate_keys(x, percent) for x in (a, b))).size, (size, added, gone)


def test_checksums_leave_out_pairs_but_no_similar_ones():
    draw = np.random.default_rng(7)
    for size in (1, 2, 9, 60, 255, 256, 700, 3000):
        for partner in (size, size * 5 // 4):
            grams = draw.integers(0, 1 << 64, 3 * size, np.uint64, endpoint=False)
            for gone in {0, 1, size // 9, size // 3, size}:
                sets = [np.sort(grams[:size]), np.sort(grams[gone:gone + partner])]
                sums = [shingle_join.checksums(x, 1 << len(x).bit_length() - 1) for x in sets]
                least, differ = shingle_join.fewest_differences(*sums), len(np.setxor1d(*sets))
                assert least <= differ
                if size > 50 and gone >= size // 3:
                    assert least > 2 * size // 8  # more than sets with a similarity of 80% may have


def test_only_pairs_that_may_be_similar_have_their_ngrams_compared(spark, monkeypatch):
    """Long texts that share a passage are many; their n-grams would fill the disks."""
    passage = [f"shared{i}" for i in range(1500)]
    texts = [passage + [f"own{i}x{j}" for j in range(1500)] for i in range(6)]
    texts.append(texts[0][:-20])
    compared, keep = [], shingle_join.stored

    def count(df, name):
        found = keep(df, name)
        compared.extend(found.collect() if name == "near" else [])
        return found

    monkeypatch.setattr(shingle_join, "stored", count)
    found = shingle_join.similar_texts(frame(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(7)}
    assert len(compared) == 1


def test_texts_with_added_words_are_similar(spark):
    rows = []
    for size in range(11, 75):
        words = [f"w{size}x{i}" for i in range(size)]
        rows += [(2 * size, " ".join(words)), (2 * size + 1, " ".join(words + [f"more{i}" for i in range((size - 2) // 9)]))]
    found = shingle_join.similar_texts(frame(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = [centres[i % 40 if i < 150 else 0] + 0.1 * draw.standard_normal(16) for i in range(260)]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = x @ x.T >= 0.9
    component = groups(260, [(a, b) for a, b in zip(*near.nonzero()) if a < b])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(260, None), (261, [0.0] * 16), (262, [float("nan")] * 16), (263, [None, 1.0])]
    found = near_vectors.near_vectors(frame(spark, rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    expected = [(i, int(near[i].sum()) - 1, c, i == c) for i, c in enumerate(component)]
    assert [tuple(r) for r in found] == expected + [(i, 0, i, True) for i in range(260, 264)]


def test_dense_clumps_of_vectors_are_linked(spark):
    draw = np.random.default_rng(8)
    centre = np.zeros((2, 64))
    centre[0, 0], centre[1, :2] = 1, (0.93, np.sqrt(1 - 0.93**2))
    vectors = np.repeat(centre, 50, axis=0) + 0.01 * draw.standard_normal((100, 64))
    x = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = x @ x.T >= 0.9
    assert near[:50, 50:].any()
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vectors.near_vectors(frame(spark, rows, "vec_id long, embedding array<double>"), recall=0).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(int(n) - 1, 0) for n in near.sum(axis=1)]


def test_an_audit_asks_on_until_it_sees_links(spark):
    from pyspark.sql import functions as F

    vectors = np.random.default_rng(9).standard_normal((2000, 48))
    a, b = (r.id for r in spark.range(2000).orderBy(F.xxhash64("id").desc()).limit(2).collect())
    vectors[a] = vectors[b] + 0.01
    nodes = frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    assert near_vectors._audit(nodes, frame(spark, [], "a long, b long"), 0.9) == 0
    assert near_vectors._audit(nodes, frame(spark, [(a, b)], "a long, b long"), 0.9) == 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_leaks(spark, block_bytes):
    words = [f"w{i}" for i in range(60)]
    items = [(str(i), " ".join(DRAW.choices(words, k=k))) for i, k in enumerate((3, 10, 15, 30, 30))] + [("5", None)]
    rows = [(i, ", ".join([*DRAW.choices(words, k=20), DRAW.choice(items[:5])[1].upper()][:i % 3 + 19])) for i in range(30)] + [(30, None), (31, "w1")]
    windows: dict[tuple, set] = {}
    for name, text in items:
        w = (text or "").split()
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(name)
    expected = []
    for key, text in rows:
        w, hit, names = re.findall(r"\w+", (text or "").lower()), set(), set()
        for window, who in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    names |= who
        expected.append((key, len(w), len(hit), sorted(names)))
    found = decontamination.find_leaks(frame(spark, rows), frame(spark, items, "item_id string, text string"), block_bytes=block_bytes)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected


def test_only_passages_with_the_benchmarks_word_pairs_are_sorted(monkeypatch):
    sort, sorted_ = decontamination.suffix_array, []
    monkeypatch.setattr(decontamination, "suffix_array", lambda words, depth: sorted_.append(int((words >= 0).sum())) or sort(words, depth))
    block = decontamination.Block([("a", "one two three four"), ("b", "five"), ("c", None)], 3)

    def found(text):
        numbers = np.array([block.numbers.get(w, -1) for w in decontamination.words_of(text)] + [-1])
        return sorted((block.names[item], length, sorted(places.tolist())) for item, length, places in decontamination.find_windows(numbers, block))

    assert found("four three two one two one three four " * 9) == found("") == found("one two, x, three four") == [] == sorted_
    assert found("two one two three x four five one two three four") == [("a", 3, [1, 7]), ("a", 3, [8]), ("b", 1, [6])]
    assert sorted_ == [9]


def test_windows_are_found_in_slices_of_few_words():
    for _ in range(300):
        items = [(str(i), " ".join(DRAW.choices("abcd", k=DRAW.randint(0, 14)))) for i in range(3)]
        block, text = decontamination.Block(items, 10), DRAW.choices("abcdx", k=DRAW.randint(0, 12))
        text += DRAW.choice(items)[1].split() + DRAW.choices("abcdx", k=DRAW.randint(0, 3))
        hit, names = set(), set()
        for name, item in items:
            words = item.split()
            size = min(10, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == words[i:i + size]:
                        hit |= {*range(at, at + size)}
                        names.add(name)
        sizes, spans, found = decontamination._search([" ".join(text)], [[]], block)
        assert (sizes, found) == ([len(text)], [names])
        assert {x for a, b in zip(spans[0][::2], spans[0][1::2]) for x in range(a, b)} == hit


def test_quality_is_learnt_from_every_label(spark):
    features = F.array(F.col("id") % 2 * 3 + F.col("id") / 100_000, *(F.lit(0.0) for _ in quality.FEATURES[1:]))
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), features.alias("features"), (F.col("id") % 2).alias("quality"))
    # Sorted by this hash, all good texts stand before the first poor one.
    rows = rows.where((F.xxhash64("features") < 0) == (F.col("quality") == 1))
    model = quality.fit_quality(rows)
    assert rows.where((model.score() >= quality.CUT) != (F.col("quality") == 1)).isEmpty()
    few = rows.where("quality = 1 or doc_id % 10000 = 0")  # one kind is rare
    assert few.where((quality.fit_quality(few).score() >= quality.CUT) != (F.col("quality") == 1)).isEmpty()


def test_quality_is_learnt_and_unlearnable_labels_reject_nothing(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.text_features(docs).join(labels, "doc_id")
    model = quality.fit_quality(rows.where("doc_id % 3 > 0"))
    held = rows.where("doc_id % 3 = 0").select("quality", model.score().alias("score")).collect()
    assert np.mean([(r.score >= quality.CUT) == (r.quality == 1) for r in held]) > 0.95
    assert quality.fit_quality(rows.where("quality = 1")).weights == [0.0] * len(quality.FEATURES)


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4242424242424242, 4242-4242-4242-4242 and 4242424242424241.", "call +1 (212) 555-0100 or 10.20.30.40",
             'mail jane.doe7@mail.example.com token = "0a1b2c3d4e5f"', "on 2024-02-29, not 2023-02-30; 123-45-6789", None, "", "no data: 12"]
    run = lambda key: [tuple(r) for r in pseudonyms.pseudonymise(frame(spark, list(enumerate(texts))), key, count="n").orderBy("doc_id").collect()]
    found = run("k")
    assert [r[2] for r in found] == [2, 2, 2, 2, 0, 0, 0] and found == run("k") != run("other")
    assert [r[1] for r in found[4:]] == texts[4:]
    plain, spaced = re.search(r"card (\d{16}), ([\d-]{19}) and 4242424242424241\.$", found[0][1]).groups()
    assert plain == spaced.replace("-", "") != "4242424242424242"
    assert re.fullmatch(r"call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} or \d+\.\d+\.\d+\.\d+", found[1][1])
    assert re.fullmatch(r'mail [a-z]{4}\.[a-z]{3}\d@mail\.example\.com token = "[\da-f]{12}"', found[2][1])
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, not 2023-02-30; \d{3}-\d\d-\d{4}", found[3][1])


def test_phone_numbers_with_any_area_code_are_hidden(spark):
    numbers = [f"+1 ({a:03}) {b}-77{c}" for a in (17, 117, 217, 999) for b in ("055", "155", "555") for c in range(10, 30)]
    found = pseudonyms.pseudonymise(frame(spark, list(enumerate(numbers))), "k").orderBy("doc_id").collect()
    made = [r.text for r in found]
    assert len(set(made)) == len(numbers) and not any(a == b for a, b in zip(made, numbers))
    for old, new in zip(numbers, made):
        assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
        assert [old[i] < "2" for i in (4, 9)] == [new[i] < "2" for i in (4, 9)]


def test_pseudonyms_are_permutations(spark):
    from pyspark.sql import functions as F

    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"), F.col("id"))
    found = values.select(pseudonyms.permute_characters(F.col("v"), "k").alias("v"), pseudonyms.permute_number(F.col("id"), 20, 50, "k").alias("n")).collect()
    assert len({r.v for r in found}) == 1000 and {r.n for r in found} == set(range(1000))


def test_articles_are_found_in_any_layout(spark):
    page = '''<html><head><title>T</title><script>if (a < b) "</p>";</script></head><body><header><h1>Site</h1></header>
    <ul class="main-menu"><li>Home<li>News</ul><div id="cookieNotice">We use cookies</div><div class="story"><h2>Title {0}</h2>
    <p>Fish &amp;  chips {0}<br>and <b>more<p>Second part {0} of it</p><div class="sidebar">Side {0}</div><section id="comments"><p>Reader {0}</section>
    </div><form><p>Mail</form><footer>Foot {0}</footer>'''
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "b", "<p>Only"), (5, "http://a.example", "")]
    found = wrappers.extract_text(frame(spark, rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    texts = [f"Title {i}\n\nFish & chips {i} and more\n\nSecond part {i} of it" for i in range(3)] + ["", "Only", ""]
    assert [(r.text, r.n_chars) for r in found] == [(t, len(t)) for t in texts]


STORY = "<p>The council met on day {0} and talked for {0} hours.</p><p>It will meet again in week {0}.</p>"
READERS = "<div id='comments'>" + "<p>Reader {0} thinks that this is quite wrong, and says so at great length.</p>" * 5 + "</div>"


@pytest.mark.parametrize("page", [
    "<body class='post has-sidebar'><div class='sidebar'>Other {0}</div><div><h1>News {0}</h1>" + STORY + "</div></body>",
    "<body><article class='post comments-open'><h2>News {0}</h2>" + STORY + "</article>" + READERS + "</body>",
    "<body><form action='/'><div class='menu'>Home</div><h1>News {0}</h1>" + STORY + "<input name='state'></form></body>",
    "<body><div><div class='top'><h1>News {0}</h1></div><div class='story'>" + STORY + "</div></div><div class='legal'>All rights</div></body>",
    "<body><div><h1>News {0}</h1><div class='social-issues-story'>" + STORY + "</div></div></body>",
    "<body><div id='post-{0}' class='post-{0}'><h1>News {0}</h1>" + STORY + "</div>" + READERS + "<ul><li>Home<li>Shop</ul></body>",
])
def test_names_of_outer_elements_do_not_hide_articles(page):
    blocks = [wrappers.blocks_of(page.format(i)) for i in range(40)]
    wrapper = wrappers.page_tree(blocks[0])
    for seen, other in enumerate(blocks[1:], 2):
        wrapper = wrappers.align(wrapper, wrappers.page_tree(other))
        if seen == 3:
            early = str(wrapper).count("[")
    assert str(wrapper).count("[") == early  # no page after the third adds anything
    for i, found in enumerate(blocks):
        assert wrappers.main_text(found, *wrappers.article_places(wrapper)) == (
            f"News {i}\n\nThe council met on day {i} and talked for {i} hours.\n\nIt will meet again in week {i}.")


def test_articles_of_no_pages_and_of_repeated_pages(spark):
    schema = "page_id long, url string, html string, text string"
    assert wrappers.extract_text(frame(spark, [], schema)).count() == 0
    found = wrappers.extract_text(frame(spark, [(1, "http://a.example", "<p>One <b>two</b>", "old")] * 3, schema)).collect()
    assert [tuple(r) for r in found] == [(1, "http://a.example", "One two", 7)] * 3
