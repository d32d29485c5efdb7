"""Tests for HTML text extraction. All sites and pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.articles import extract_article_text
from featureloom.llm.html_blocks import parse_blocks
from featureloom.llm.html_extraction import extract_main_text, infer_wrappers
from featureloom.llm.wrappers import Wrapper
from tests.llm.corpus import random_words, with_conflicting_columns
from tests.support import assert_same_rows, make_df

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>
        {body}<aside>{advert}</aside><form><label>Mail</label></form></article>
        <section id=comments>{comments}</section></main><footer>{advert}</footer>""",
    "named": """<div class="page with-sidebar"><div class=cookieNotice>{advert}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class=entry>{body}
        <div class=ad-slot>{advert}</div></div></div><div id=sidebar>{menu}{advert}</div></div>""",
    "cryptic": """<div class=qa>{menu}</div><div class=qb>We use cookies.</div><div class=qc>
        <div class=qd><h1>{title}</h1>{body}<div class=qe>Thanks for reading.</div>
        <div class=qf>{menu}</div></div><div class=qg>{comments}</div></div>
        <div class=qh>{advert}</div>""",
    "bare": """<div>{menu}</div><div>{advert}</div><div><h2>{title}</h2>{body}</div>
        <div>{comments}</div><div>All ours.</div>""",
    "alike": """<div><p>{advert}</p></div><div><p>{title}</p>{body}</div>
        <div><p>All ours.</p></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>All ours.</table>""",
    "flat": """<div>{menu}</div><h1>{title}</h1>{body}{comments}<div class=zz>All ours.</div>""",
}
HTML_FRAGMENTS = """<p> </p> <div> </div> <h2> <ul> <li> </ul> <a> </a> <nav> <b <!-- --> <script> </ <é
    </é <br> " = x y &amp; &#""".split()


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_page(layout, seed):
    """Generate a page and return its markup and expected main text."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return " ".join(
            random_words(rng.getrandbits(32), rng.randint(min_words, max_words))
        )

    title = make_text(3, 6)
    paragraphs = [make_text(20, 60) for _ in range(rng.randint(1, 6))]
    comments = [(make_text(1, 2), make_text(10, 50)) for _ in range(rng.randint(0, 12))]
    markup = LAYOUTS[layout].format(
        number=seed,
        title=title,
        body="".join(f"<p>{text}" + rng.choice(["</p>", ""]) for text in paragraphs),
        menu="".join(f"<li><a href=/x>{make_text(1, 2)}</a>" for _ in range(6)).join(
            ["<ul>", "</ul>"]
        ),
        advert=make_text(5, 15),
        comments="".join(
            f"<div class=c><h4>{author}</h4><p>{text}</div>"
            for author, text in comments
        ),
    )
    return f"<!DOCTYPE html><title>{title}</title><body>{markup}", " ".join(
        [title, *paragraphs]
    )


def infer_wrapper(*markups):
    wrapper = Wrapper()
    for markup in markups:
        wrapper.add_page(parse_blocks(markup))
    return wrapper


def test_mismatches_become_slots_optionals_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Menu</h1><h2>Soup</h2><p>2</p>",
        "<h1>Menu</h1><pre>New</pre><h2>Tea</h2><p>1</p><h2>Pie</h2><p>3</p>",
    )
    assert (
        wrapper.root.expression()
        == "body[h1[#fixed] pre[#fixed]? (h2[#slot] p[#slot])+]"
    )
    assert wrapper.matches(parse_blocks("<h1>a</h1>" + "<h2>b</h2><p>c</p>" * 5))
    for markup in (
        "<h1>a</h1><h2>b</h2>",
        "<h2>b</h2><p>c</p>",
        "<h1>a</h1><h2>b</h2><p>c<p>d",
    ):
        assert not wrapper.matches(parse_blocks(markup))


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_single_pass_and_merged_wrappers_match_all_training_pages(markups):
    merged = infer_wrapper(*markups[::2])
    merged.add_wrapper(Wrapper.from_json(infer_wrapper(*markups[1::2]).to_json()))
    for wrapper in (infer_wrapper(*markups), merged):
        assert all(wrapper.matches(parse_blocks(markup)) for markup in markups)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    wrapper = infer_wrapper(*(make_page(layout, seed)[0] for seed in range(30)))
    for markup, text in (make_page(layout, seed) for seed in range(100, 150)):
        assert extract_article_text(wrapper, parse_blocks(markup)) == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>caf&eacute; &lt;b&gt; &amp;amp; &#x1F642;", "café <b> &amp; 🙂"),
        ("<p> an\n\t un<b>brok</b>en word ", "an unbroken word"),
        (
            "<p>a<br>b<p title='>'>c < d<script>'</p>'</script><!-- <p>e -->f",
            "a b c < df",
        ),
        (
            "<p>a<span hidden>x</span><p style='display: none'>y<p>b <a href=x>link</a>",
            "a b link",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        ("<form><main><p>inside a form</main></form>", "inside a form"),
        ("<div class=a>left</div><div class=b>tied</div>", "left tied"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>cut off<a href='", "cut off"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="endless reference"),
    ],
)
def test_extracts_text_with_empty_wrapper(markup, text):
    assert extract_article_text(Wrapper(), parse_blocks(markup)) == text


@pytest.mark.parametrize("depth", [1, 62, 63, 64, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    markup = """<header>site</header><nav><div>menu</div>more</nav><div class=with-sidebar>
        <h1>title</h1><p>first<span hidden>x</span><div class=ad><div>buy</div>now</div>
        <p>second</div><aside><p>aside</aside><div id=comments>reply</div><footer>end"""
    assert (
        extract_article_text(Wrapper(), parse_blocks("<div>" * depth + markup))
        == "title first second"
    )


def test_article_on_duplicate_pages_is_not_treated_as_template():
    markup, text = make_page("semantic", 0)
    assert (
        extract_article_text(infer_wrapper(*[markup] * 10), parse_blocks(markup))
        == text
    )


def test_preserves_title_shared_across_articles():
    markups = [
        f"<h1>Site</h1><article><h1>News</h1><p>story {n}</article>" for n in range(9)
    ]
    assert (
        extract_article_text(infer_wrapper(*markups), parse_blocks(markups[0]))
        == "News story 0"
    )


def test_infers_wrappers_across_partitions_with_two_layouts_on_skewed_host(
    spark, large_tables
):
    sites = [("hot", "cryptic")] * 5 + [
        ("hot", "semantic"),
        ("b", "bare"),
        ("c", "table"),
    ]
    pages = [
        (page_id, host, *make_page(layout, page_id))
        for page_id, (host, layout) in enumerate(sites * 30)
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}.test/{page_id}", html)
            for page_id, host, html, _ in pages
        ],
    )
    wrappers_df = infer_wrappers(pages_df.repartition(5))
    assert wrappers_df.count() == 3
    extracted_df = extract_main_text(pages_df, wrappers_df).drop("url")
    assert_same_rows(
        extracted_df, [(page_id, text, len(text)) for page_id, _, _, text in pages]
    )


def make_post(seed):
    """Return the markup and main text of a page with a unique article ID and an unmarked teaser."""
    slug = "".join(chr(ord("k") + int(digit)) for digit in f"{seed:06}")
    text = " ".join(random_words(seed, 60))
    teaser = " ".join(random_words(seed + 10**6, 30))
    return (
        f"<div class=qc><div id={slug}><p>{text}</div></div><div class=qh>{teaser}</div>",
        text,
    )


def test_infers_complete_wrapper_for_host_with_thousands_of_terms(spark, large_tables):
    pages = [("big", *make_post(n)) for n in range(1500)] + [
        ("b", *make_page("bare", n)) for n in range(30)
    ]
    rows = [
        (page_id, f"http://{host}.test/", html)
        for page_id, (host, html, _) in enumerate(pages)
    ]
    pages_df = make_pages_df(spark, rows).repartition(3)
    wrappers_df = infer_wrappers(pages_df)
    extracted_df = extract_main_text(pages_df, wrappers_df).select("page_id", "text")
    assert_same_rows(
        extracted_df, [(page_id, text) for page_id, (_, _, text) in enumerate(pages)]
    )
    reference = infer_wrapper(*(html for host, html, _ in pages if host == "big"))
    assert (
        max(Wrapper.from_json(row.wrapper).size for row in wrappers_df.collect())
        == reference.size
    )


def test_wrapper_can_be_updated_after_extraction():
    wrapper = Wrapper()
    for seed in range(30):
        markup, text = make_page("cryptic", seed)
        wrapper.add_page(parse_blocks(markup))
        extracted = extract_article_text(wrapper, parse_blocks(markup))
    assert extracted == text


def with_closing_line(seed, line):
    markup, text = make_page("cryptic", seed)
    return markup.replace("Thanks for reading.", line), text


@pytest.mark.parametrize(("n_pages", "is_template"), [(89, False), (90, True)])
def test_template_detection_uses_exact_counts(n_pages, is_template):
    pages = [with_closing_line(seed, f"Offer {seed % 30}") for seed in range(n_pages)]
    extracted = extract_article_text(
        infer_wrapper(*(markup for markup, _ in pages)), parse_blocks(pages[0][0])
    )
    assert extracted == pages[0][1] + ("" if is_template else " Offer 0")


@pytest.mark.parametrize("max_terms", [1000, 5])
def test_treats_rotating_and_near_constant_lines_as_template(
    spark, large_tables, max_terms
):
    pages = [("a", *with_closing_line(n, f"Offer {n % 30}")) for n in [*range(90)] * 2]
    pages += [
        ("b", *with_closing_line(n, f"Offer {n}" if n < 8 else "Bye"))
        for n in range(90)
    ]
    rows = [
        (page_id, f"http://{host}.test/", html)
        for page_id, (host, html, _) in enumerate(pages)
    ]
    pages_df = make_pages_df(spark, rows).repartition(5)
    wrappers_df = infer_wrappers(pages_df, max_terms)
    extracted_df = extract_main_text(pages_df, wrappers_df).select("page_id", "text")
    assert_same_rows(
        extracted_df, [(page_id, text) for page_id, (_, _, text) in enumerate(pages)]
    )
    for row, n_lines in zip(sorted(wrappers_df.collect()), [30, 9]):
        slots = Wrapper.from_json(row.wrapper).root.slots()
        assert (n_lines, 90) in {(slot.n_texts, slot.n_articles) for slot in slots}


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_partial_wrapper_checksums_map_to_merged_slots(markups):
    merged = Wrapper.from_parts(
        infer_wrapper(*markups[offset::3]) for offset in range(3)
    )
    checksums_by_slot = [set() for _ in merged.root.slots()]
    for part in (infer_wrapper(*markups[offset::3]) for offset in range(3)):
        for slot_index, (checksums, _) in zip(
            merged.slot_numbers(part), part.take_checksums()
        ):
            checksums_by_slot[slot_index] |= checksums
    assert checksums_by_slot == [slot.texts for slot in merged.root.slots()]


def test_preserves_text_for_edge_case_rows_and_at_wrapper_size_limit(spark):
    paragraphs = ["🙂"] * 50_000
    many_classes_html = "".join(
        f"<p class={a}{b}>{a}{b}" for a in "klmn" for b in "wxyz"
    )
    cases = [
        (1, "a.test", None, ""),
        (2, "a.test", "", ""),
        (None, None, "<p>no address", "no address"),
        (None, None, "<p>no address", "no address"),
        (3, "b.test", "<p>".join(paragraphs), " ".join(paragraphs)),
        (
            4,
            "c.test",
            many_classes_html,
            " ".join(a + b for a in "klmn" for b in "wxyz"),
        ),
    ]
    pages_df = make_pages_df(spark, [case[:3] for case in cases])
    extracted_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms=5))
    assert_same_rows(
        extracted_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(
        make_pages_df(spark, []), infer_wrappers(make_pages_df(spark, []))
    ).isEmpty()
