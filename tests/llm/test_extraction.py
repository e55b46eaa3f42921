"""Tests for main-text extraction. All pages and reader comments are synthetic test data."""

from __future__ import annotations

import re
from html import unescape
from itertools import combinations, product
from random import Random

from quotelake.llm.extraction import Weights, main_text
from quotelake.llm.min_cut import solve_min_cut
from quotelake.llm.queries import page_main_texts
from tests.llm.corpus import apply_to_texts, read_rows_by_id

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower fields were under water."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds to the ridge, where they will stay until spring."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
COMMENT = (
    "<p>"
    + "I remember the last flood very well, and it was worse than this one. " * 5
    + "</p>"
)
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><p>News since 1900.</p><nav>{MENU}</nav></header><main><article>
        <header><h1>Flood</h1></header>{BODY}<footer>Filed under weather.</footer></article>
        <section id=comments><article>{COMMENT}</article></section></main><aside><article>{COMMENT}</article></aside>
        <form><label>Your address, please.</label><input><button>Send</button></form><footer>© Daily</footer>""",
    "class names": f"""<div class="cookieBanner">We value your privacy, and ask you to agree.</div>
        <div id=top-menu>{MENU}</div><div class="layout has-sidebar"><div class="post"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Boots that never leak, now at half the price.</div><p>{SECOND_PARAGRAPH}</p></div>
        <div class="sidebar">{COMMENT}</div></div><div class="comment-body">{COMMENT * 3}</div>""",
    "meaningless names": f"""<div class=a1>{MENU}</div><div class=b2><h1>Flood</h1><div class=c3>{BODY}</div></div>
        <div class=d4><h3>More</h3>{MENU}<p>We are a small team.</p></div><div class=e5>© 2024 The Daily</div>""",
    "unmarked extras": f"""<div class=k1><h1>Flood</h1><div class=k2><p>{FIRST_PARAGRAPH}</p><div class=k3>Boots, half price</div>
        <p>{SECOND_PARAGRAPH}</p></div><div class=k4><div class=k5><b>Kim</b><p>It was worse last time.</p></div></div></div>
        <div class=k6>{COMMENT}</div>""",
    "no names": f"<div><h1>Flood</h1><div>{BODY}</div><div><h3>2 Comments</h3>{COMMENT * 2}</div></div>",
    "no paragraphs": f"<div>{MENU}</div><div><h2>Flood</h2><div class=x>{FIRST_PARAGRAPH}</div><div class=x>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"<main><h1>Flood</h1><section id=a><p>{FIRST_PARAGRAPH}</section><section id=b><p>{SECOND_PARAGRAPH}</section></main>",
    "table": f"<table><tr><td>{MENU}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>© The Daily</table>",
    "all in a form": f"<form><div>{MENU}</div><main><h1>Flood</h1>{BODY}</main><div class=foot>Imprint.</div></form>",
    "title outside": f"<nav>{MENU}</nav><h1>Flood</h1><div class=entry>{BODY}</div><div>{MENU}</div>",
    "in two parts": f"""<h1>Flood</h1><div class=t><p>{FIRST_PARAGRAPH}</p></div><div>Advertisement</div>
        <div class=t><p>{SECOND_PARAGRAPH}</p></div><div>{MENU}</div>""",
    "unclosed": f"<NAV>{MENU}</NAV><ARTICLE><H1>Flood<P><B>{FIRST_PARAGRAPH}<br><P>{SECOND_PARAGRAPH}</ARTICLE></span><footer>Bye.",
    "unseen": f"""<title>Other</title><style>p>a{{}}</style><article><h1>Flood</h1><script>x="</p><p>No."</script>
        <!-- <p>No.</p> --><p title="a>b">{FIRST_PARAGRAPH}<span hidden>No.</span></p><noscript><p>No.</p></noscript>
        <div style="display: none"><p>No.</p></div><svg><text>No.</text></svg><p>{SECOND_PARAGRAPH}</p>{MENU}</article>""",
}


def test_min_cut_minimizes_cost_and_breaks_ties_by_fewest_selected_nodes():
    random = Random(1)
    for _ in range(300):
        n_nodes = random.randint(0, 7)
        scores = [random.randint(-6, 6) for _ in range(n_nodes)]
        edges = [
            (a, b, random.randint(0, 4))
            for a, b in combinations(range(n_nodes), 2)
            if random.random() < 0.5
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(solve_min_cut(scores, edges)) == min(
            product((False, True), repeat=n_nodes), key=compute_cost
        )


def test_extracts_article_from_every_layout(spark):
    assert dict(
        zip(PAGE_LAYOUTS, apply_to_texts(spark, main_text, PAGE_LAYOUTS.values()))
    ) == dict.fromkeys(PAGE_LAYOUTS, ARTICLE)


def test_neighbour_smoothing_keeps_block_rejected_by_classifier(spark):
    page = f"<article><p>{FIRST_PARAGRAPH}</p><p><a href=/map>The map of the valley</a></p><p>{SECOND_PARAGRAPH}</p></article>"
    unsmoothed = Weights(adjacent=0, same_parent=0, same_grandparent=0)
    assert apply_to_texts(spark, main_text, [page]) == [
        f"{FIRST_PARAGRAPH}\nThe map of the valley\n{SECOND_PARAGRAPH}"
    ]
    assert apply_to_texts(spark, lambda html: main_text(html, unsmoothed), [page]) == [
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        (
            "<p> caf&eacute;&nbsp;&amp;lt;\n\t<i>it</i>alic &#x1F600; </p>",
            "café &lt; italic 😀",
        ),
        ("<p>Same.</p><p>Same.</p>", "Same.\nSame."),
        ("<p>Cut off.</p><a href='", "Cut off."),
        ("<p>Never closed.</p><!-- <p>Hidden.</p>", "Never closed."),
        (f"<p>&#{'9' * 5000};</p>", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 30_000 + "Deep." + "</b>" * 30_000, "Deep."),
        (
            f"<article>{BODY * 10_000}</article><footer>End.</footer>",
            "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
        ),
    ]
    assert apply_to_texts(spark, main_text, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert apply_to_texts(spark, main_text, []) == []


def test_fuzzed_markup_does_not_raise_or_leak_tags(spark):
    random = Random(2)
    tags = "p div li td tr h1 a b html body main article nav script svg br form section".split()
    tokens = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        "<p hidden>",
        "<!--",
        "-->",
        "Word. ",
        " ",
    ]
    texts = apply_to_texts(
        spark, main_text, ["".join(random.choices(tokens, k=60)) for _ in range(2000)]
    )
    assert any(texts) and not any(
        "<" in text or text != text.strip() or "\n\n" in text for text in texts
    )


def test_query_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    pages = read_rows_by_id(data_dir, "pages")
    rows = page_main_texts(spark, data_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", pages[row.page_id]["html"], re.DOTALL
        )[1]
        expected = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert (row.url, row.text, row.n_chars) == (
            pages[row.page_id]["url"],
            expected,
            len(expected),
        )
