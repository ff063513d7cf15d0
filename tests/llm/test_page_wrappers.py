"""Main text of made-up pages whose text is known."""

from __future__ import annotations

from tesoura.llm.page_wrappers import extract_text

SCHEMA = "page_id long, url string, html string, text string, row int"


def page(i: int, body: str, site: str) -> tuple:
    return (i, f"https://{site}/p/{i}", body, "old", i)


def test_templates(spark):
    rows, wanted = [], {}
    for i in range(12):
        own = f"Own text {i} about things &amp; more <b>b</b>old{'.' * i}"
        rows.append(page(i, f"""<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
            <header>Site</header><nav><ul><li>One<li>Two</ul></nav><!-- <p>no</p> --><div class="ad">Buy {i}</div>
            <article><h1>Head {i}</h1><p>{own}<p class="notice">Cookies!</p>{'<p>More  text</p>' * (i % 3)}</article>
            <section id="comments"><p>First! {i}</p></section><footer>&copy; us</footer></body></html>""", "a.example.com"))
        wanted[i] = " ".join([f"Head {i}", f"Own text {i} about things & more bold{'.' * i}", *["More text"] * (i % 3)])
        # No article element: the place with most text is learned from the host's pages, and a fixed line in it is the template's.
        rows.append(page(100 + i, f"""<html><body><div id="top"><a href="/">Home</a></div><div id="c{i}"><h2>Title {i}</h2>
            <p>{'Long own words. ' * (5 + i)}</p><hr><em>Read on our site</em><hr></div><div class="sidebar"><p>{'side ' * 50}</p></div><div>foot</div></body>""", "b.example.com"))
        wanted[100 + i] = f"Title {i} " + " ".join(["Long own words."] * (5 + i))
    rows += [page(200, None, "c.example.com"), page(201, "", "c.example.com"), (202, None, "plain text &lt;3", None, None), (203, "no url", "<p title='x>y", None, 1)]
    wanted |= {200: "", 201: "", 202: "plain text <3"}
    got = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["page_id", "url", "row", "text", "n_chars"]
    found = {r.page_id: r for r in got.collect()}
    assert len(found) == len(rows)
    assert {i: found[i].text for i in wanted} == wanted
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_lines_of_the_template_go(spark, monkeypatch):
    """A fixed line inside the article, and one at the end of long and varied pages, are no main text; shared lines of few pages are."""
    rows, wanted = [], {}
    for i in range(12):
        shared = "<p>As said before.</p>" if i % 3 == 0 else ""
        rows.append(page(i, f"""<body><nav>Menu</nav><article><h1>Head {i}</h1><p>Own {i} {'words ' * i}</p>{shared}
            <p>Subscribe for more</p></article></body>""", "a.example.com"))
        wanted[i] = " ".join(f"Head {i} Own {i} {'words ' * i}{'As said before.' if shared else ''}".split())
        blocks = [f"<{'h2' if (i * k) % 7 < 3 else 'p'} class=k{chr(97 + k % 23)}>Block {k} of {i}</{'h2' if (i * k) % 7 < 3 else 'p'}>" for k in range(1500)]
        rows.append(page(100 + i, f"<body><div><p>Welcome to us</p>{''.join(blocks)}<p>All rights kept</p></div></body>", "b.example.com"))
        wanted[100 + i] = " ".join(f"Block {k} of {i}" for k in range(1500))
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == wanted
    # Beyond the size for a broadcast, the pages of a host are spread.
    monkeypatch.setattr("tesoura.llm.page_wrappers.BROADCAST_BYTES", 0)
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == wanted


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
