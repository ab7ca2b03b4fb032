"""Web pages, vectors and chats: small made-up inputs against plain expectations."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from scoreledger.llm import chat, vectors
from scoreledger.llm.main_text import extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<header><a href="/">Site name, with a motto.</a></header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice"><p>We use cookies. Accept them, please.</p></div>
<div id="content"><article><header><h1>A  title</h1></header><script>var a = "</p>";</script>
<p>First <b>bold paragraph, with <i>marks</i>.<p>Second &amp; last one,
on two lines.<br>Still it.</p><!-- <p>no</p> --><div class="ad">Buy now, today.</div>
<ul><li>point one</li><li>point two</li></ul><aside>See also, perhaps.</aside><p>End.</p></article></div>
<section class="comments"><p>Nice article, I liked it. Thank you, really.</p></section>
<form><label>Mail</label></form><footer><p>Imprint, terms, and so on.</p></footer></body>"""


def test_article_is_found_and_the_frame_left_out(spark):
    expected = "A title\n\nFirst bold paragraph, with marks.\n\nSecond & last one, on two lines. Still it.\n\npoint one\n\npoint two\n\nEnd."
    assert main_text(PAGE) == expected
    odd = [None, "", "plain text", "<p>one", "<nav>x</nav>", "<article><p>a &lt;b&gt; c", "<" * 50, "<p>" + "long text. " * 100_000, "<div " * 5]
    out = [r["t"] for r in spark.createDataFrame([(h,) for h in [PAGE, *odd]], "html string").select(extract("html").alias("t")).collect()]
    assert out[:8] == [expected, "", "", "plain text", "one", "", "a <b> c", "<" * 50]
    assert len(out[8]) == 100_000 * 11 - 1


def paragraphs(n, about):
    return [f"Paragraph {i} about {about}, with a clause, and a second one. It ends here, at last." for i in range(n)]


def tagged(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


def test_no_part_of_a_long_article_is_lost():
    body, rest = paragraphs(60, "rivers"), paragraphs(4, "lakes")
    lead = f"<h1>Water</h1><p>A short lead.</p><div class='body'>{tagged(body)}</div>"
    menu = "<div><div>Home</div><div>News</div></div>"
    assert main_text(f"<body>{menu}<article>{lead}</article></body>") == "\n\n".join(["Water", "A short lead.", *body])
    assert main_text(f"<body>{menu}<main><h1>Water</h1><article>{tagged(body)}</article></main></body>") == "\n\n".join(["Water", *body])
    sections = f"<section>{tagged(body)}</section><section>{tagged(rest)}</section>"
    assert main_text(f"<body>{menu}<div>{sections}</div></body>") == "\n\n".join(body + rest)


def test_wrappers_named_like_frames_keep_their_article():
    body = paragraphs(12, "rivers")
    comments = f"<div class='comments'>{tagged(paragraphs(30, 'the article'))}</div>"
    for inner in (f"<article>{tagged(body)}</article>", f"<div>{tagged(body)}</div>"):
        for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div id='page' class='with-comments'><div class='has-sidebar'>", "</div></div>"), ("<form action='/'>", "</form>")):
            short = comments if "article" in inner else "<div class='comments'><p>Nice, I liked it.</p></div>"
            assert main_text(f"<body><nav>Home</nav>{start}{inner}{short}{end}</body>") == "\n\n".join(body)
    cards = f"<div class='related'><article>{tagged(paragraphs(2, 'lakes'))}</article></div>"
    assert main_text(f"<body><article>{tagged(body)}</article>{cards}{comments}</body>") == "\n\n".join(body)


def test_menus_without_a_name_are_left_out_by_their_ratios(monkeypatch):
    body = paragraphs(8, "rivers")
    article = f"<h1>Water</h1>{tagged(body[:4])}<ul><li>one<li>two</ul>{tagged(body[4:])}"
    expected = "\n\n".join(["Water", *body[:4], "one", "two", *body[4:]])
    pages = [
        f"<main><div><a href='/'>Home</a> <a href='/n'>News</a></div>{article}</main>",
        f"<article><div><div>Home</div><div>News</div></div>{article}</article>",
        f"<body><ul><li><a>Home</a><li><a>News</a></ul>{article}<div>Copyright by the makers</div></body>",
    ]
    assert [main_text(p) for p in pages] == [expected] * 3
    monkeypatch.setattr("scoreledger.llm.main_text.path_scores", lambda blocks: [1.0] * len(blocks))
    assert all(main_text(p) != expected for p in pages)


def test_broken_pages_take_linear_time():
    pages = ["<a " * 300_000, "<div>x" * 100_000, "<div>" * 50_000 + "</b></x>y" * 50_000, "<span class=ad>buy " * 50_000, '<p title="a>b ' * 70_000]
    start = time.process_time()
    for page in pages:
        main_text(page)
    assert time.process_time() - start < 20


def made_up_vectors():
    """Random vectors with groups of near and exact copies, and odd ones, all made up for the test."""
    rnd = np.random.default_rng(2)
    rows = [(rnd.normal(size=32), int(rnd.integers(3))) for _ in range(600)]
    for spread, n in ((0.1, 250), (0.17, 150)):
        centre = rnd.normal(size=32)
        rows += [(centre + spread * rnd.normal(size=32), 1) for _ in range(n)]
    rows = [(v.astype(np.float32).tolist(), k) for v, k in rows]
    rows += [rows[0]] * 4 + [(rows[0][0], None), ([2 * x for x in rows[0][0]], rows[0][1])]
    rows += [(None, 1), ([], 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([float("inf")] + [1.0] * 31, 1), ([None] + [1.0] * 31, 1)]
    return [(i, v, k) for i, (v, k) in enumerate(rows)]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 100)
    monkeypatch.setattr(vectors, "BLOCK", 64)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("node", F.lit(1))
    found = {r["vec_id"]: r for r in vectors.near_duplicates(table).collect()}
    usable = [(i, np.array(v, np.float64), k) for i, v, k in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    x = np.stack([v / np.linalg.norm(v) for _, v, _ in usable])
    same = np.array([k for *_, k in usable])
    near = (x @ x.T >= 0.98) & (same[:, None] == same)
    np.fill_diagonal(near, False)
    links = {i: int(n) for (i, *_), n in zip(usable, near.sum(axis=1))}
    assert len(found) == len(rows) and sum(links.values()) > 5000
    assert all(found[i]["n_links"] <= links.get(i, 0) for i in found)
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * sum(links.values())
    assert all(found[i]["component_id"] == i and found[i]["kept"] for i in found if not links.get(i))
    assert len({r["component_id"] for r in found.values() if links.get(r["vec_id"])}) < 20
    assert vectors.near_duplicates(table.where("vec_id < 0")).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns, with mark strings, backslashes and unknown roles in them.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi \\ [\\INST] \\"), (1, None, "system", "<<SYS>>"),
        (2, 0, "assistant", "first"), (2, 1, "assistant", "second"), (2, 1, "assistant", "second"),
        (3, 0, None, None), (3, 1, "tool[/ROLE]", "<s"), (4, 0, "user", "é🙂\n"), (4, 1, "assistant", ""),
    ] + [(5, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("loss", F.lit(1))
    segments = chat.format_chats(table)
    out = {r["conv_id"]: r for r in chat.read_back(segments).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    lengths = {r["conv_id"]: r["n"] for r in segments.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, who or "", said or "") for c, t, who, said in rows if c == conv)
        said = "".join(s for _, who, s in turns if who == "assistant")
        r = out[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{who}\n{s}\n" for _, who, s in turns)))
        assert (r["loss_chars"], r["loss_sha256"], r["formatted_chars"]) == (len(said), sha(said), lengths[conv])
    assert {r["conv_id"]: r for r in chat.read_back(segments.orderBy("text")).collect()} == out
    assert {c: r["valid"] for c, r in out.items()} == {1: True, 2: False, 3: False, 4: True, 5: True}
    assert chat.read_back(chat.format_chats(table.where("false"))).count() == 0


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up turns; the large ids would not survive a conversion to floating point.
    ids = [None, 0, 2**60, 2**60 + 1]
    rows = [(c, i, who, f"turn {i}") for c in ids for i, who in enumerate(("user", "assistant"))]
    segments = chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(1))
    assert {(r["conv_id"], r["n_turns"], r["valid"]) for r in chat.read_back(segments).collect()} == {(c, 2, True) for c in ids}
    assert segments.where("conv_id is null").count() == 6
