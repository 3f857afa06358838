"""Tests for wrapper inference and main text extraction. All sites, articles and comments are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid.llm import extract_main_text, infer_wrappers
from timebraid.llm.extraction import learn_wrapper, extract_page_text
from timebraid.llm.markup import Text, tokenize
from timebraid.llm.wrappers import (
    Term,
    iter_blocks,
    from_json,
    generalize,
    parse_page,
    to_json,
)

HTML_FRAGMENTS = "x|y|<p>x|</p>|<h2>y</h2>|<div>|</div>|<div class=k>z|<li>x|<ul>|</ul>|<td>|<a href>|<!--|-->|<|&".split(
    "|"
)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{noise}</aside><section id=comments>{comments}</section></article></main><footer>{noise}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div class=topNav>{menu}</div><div class=cookie-notice>{noise}</div>"
        "<div class=post><h1>{title}</h1><div class='ad ad-7'>{noise}</div>{body}<form><p>{noise}</form></div>"
        "<div class=sidebar><p>{noise}</div><div class=comments>{comments}</div></div>"
    ),
    "cryptic": (
        "<div class=qx><ul>{menu}</ul></div><div class=zk><div class=tt><h1>{title}</h1></div><div class=bb>{body}"
        "<div class=ss>Tell your friends about this page</div></div><div class=cc>{comments}</div></div>"
        "<div class=ff>All rights reserved</div>"
    ),
    "anonymous": (
        "<div><ul>{menu}</ul></div><div>{noise}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>"
        "<div>All rights reserved</div>"
    ),
    "numbered": (
        "<div class=c1><ul>{menu}</ul></div><div class=c2><h2>{title}</h2>{body}</div><div class=c3><p>{noise}</div>"
        "<div class=c4>{comments}{comments}</div>"
    ),
    "captioned": (
        "<p>{noise}<div class=with-sidebar><div class=entry-header><h1>{title}</h1></div>{body}"
        "<div><h3>Comments (3)</h3><p>{noise}{comments}</div></div>"
    ),
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{noise}<tr><td>Imprint</table>",
}


def make_page_and_text(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_text(n_words: int) -> str:
        return " ".join(f"w{rng.randrange(9_999)}" for _ in range(n_words))

    title = generate_text(4)
    blocks = [
        (rng.choice(["p", "p", "p", "h2"]) if n else "p", generate_text(25))
        for n in range(rng.randint(1, 9))
    ]
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu="".join(
            f"<li><a href='/{n}'>{generate_text(1)}</a>"
            for n in range(rng.randint(1, 5))
        ),
        comments="".join(
            f"<div><b>{generate_text(1)}</b><p>{generate_text(20)}</p></div>"
            for _ in range(rng.randint(0, 4))
        ),
        noise=generate_text(12),
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n\n".join(
        [title, *(text for _, text in blocks)]
    )


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h3>New</h3><h2>Bob</h2><dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h</dl>",
    ]
    wrapper = learn_wrapper(pages)
    assert (
        str(wrapper)
        == "<h1>#fixed</>(<h3>#fixed</>)?<h2>#slot</><dl>(<dt>#slot</><dd>#slot</>)+</>"
    )
    assert from_json(to_json(wrapper)) == wrapper


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_unseen_pages_from_same_site(layout):
    wrapper = learn_wrapper(make_page_and_text(layout, seed)[0] for seed in range(16))
    for page, text in (make_page_and_text(layout, seed) for seed in range(100, 200)):
        assert extract_page_text(page, wrapper) == text


def test_extraction_handles_mixed_and_unseen_layouts():
    wrapper = learn_wrapper(
        make_page_and_text(["named", "table"][seed % 2], seed)[0] for seed in range(16)
    )
    for layout in ("named", "table", "semantic", "anonymous"):
        for page, text in (
            make_page_and_text(layout, seed) for seed in range(100, 130)
        ):
            assert extract_page_text(page, wrapper) == text


def test_unlabelled_boilerplate_is_kept_without_wrapper():
    assert "Tell your friends" in extract_page_text(
        make_page_and_text("cryptic", 100)[0]
    )


def test_keeps_text_that_differs_from_fixed_template_text():
    def make_page_with_note(seed: int, note: str) -> str:
        return f"<article><h1>Title {seed}</h1><p>{f'body{seed} ' * 30}<div class=xy>{note}</div></article>"

    wrapper = learn_wrapper(
        make_page_with_note(seed, "On every page") for seed in range(6)
    )
    assert extract_page_text(make_page_with_note(9, "On every page"), wrapper).endswith(
        "body9"
    )
    assert extract_page_text(make_page_with_note(9, "Only here"), wrapper).endswith(
        "body9\n\nOnly here"
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page, text = make_page_and_text("named", 0)
    assert extract_page_text(page, learn_wrapper([page] * 9)) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just\n text < 3", "just text < 3"),
        ("one<br>line<BR/>\n<br>two", "one line\n\ntwo"),
        ("<nav>only a menu</nav>", ""),
        (
            "<p>a&amp;lt;b &#x41;&#66;&nbsp;&copy;<p>w<b>or<i>d</b><br>next",
            "a&lt;b AB ©\n\nword next",
        ),
        (
            "<SCRIPT>x='</p><p>no'</script ><!-- <p>no --><P title='a>b'>yes<style>p{}",
            "yes",
        ),
        (
            "<p>a <span class=ad>b<span>c</span>d</span> <button>e</button>f<p hidden>g</div></p><p",
            "a f",
        ),
        (
            "<article><p>See <a href=x>this</a> for more.<p><a href=y>link</a></article>",
            "See this for more.\n\nlink",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<span class=ad>"
            + "<span>" * 50_000
            + "</span>" * 50_000
            + "advert</span>prose",
            "prose",
        ),
        (
            "<article>" + "<h2>a</h2><section>b</section><h2>a</h2><section>" * 500,
            "\n\n".join("aba" * 500),
        ),
        ("<p>&#" + "9" * 9_000 + ";", "�"),
        ("<article>" + "<h2>a</h2><p>b<p>c" * 9_000, "\n\n".join("abc" * 9_000)),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_pathological_markup(page, text):
    assert extract_page_text(page) == text
    assert extract_page_text(page, from_json(to_json(learn_wrapper([page])))) == text


@pytest.mark.parametrize("depth", [70, 5_000])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_recognizes_end_tags_and_boilerplate_in_deeply_nested_markup(tag, depth):
    inner_html = "<nav><p>menu</nav><aside>box</aside><div class=ad>advert</div><p>deep</p><footer>imprint</footer>"
    nested_html = f"<{tag}>" * depth + inner_html + f"</{tag}>" * depth
    page = f"<div><article><h1>Title</h1><p>before</p>{nested_html}<p>after</p></article></div>"
    assert (
        extract_page_text(page)
        == extract_page_text(page, learn_wrapper([page]))
        == "Title\n\nbefore\n\ndeep\n\nafter"
    )


def test_finds_article_inside_deeply_nested_containers():
    page = (
        "<div>" * 500
        + "teaser<form><article><header><h1>Title</h1></header><p>The story</article></form>"
    )
    assert extract_page_text(page) == "Title\n\nThe story"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join),
        min_size=2,
        max_size=4,
    )
)
def test_aligning_arbitrary_markup_preserves_each_text_block_exactly_once(pages):
    def collect_blocks(term: Term) -> list[tuple[int, str]]:
        return [
            *iter_blocks(term),
            *(block for part in term.parts for block in collect_blocks(part)),
        ]

    tokens = list(tokenize(pages[0]))
    aligned = generalize(learn_wrapper(pages[1:]), parse_page(tokens))
    assert sorted(collect_blocks(aligned)) == [
        (n, token.content) for n, token in enumerate(tokens) if isinstance(token, Text)
    ]


def test_pages_are_matched_to_wrappers_by_host(spark):
    rows = [
        (f"https://{layout}.test/{n}", *make_page_and_text(layout, n))
        for layout in LAYOUTS
        for n in range(20)
    ]
    rows += [
        (f"http://CRYPTIC.test/more/{n}", *make_page_and_text("cryptic", n))
        for n in range(20, 300)
    ]
    rows += [
        rows[0],
        (None, "<p>no host", "no host"),
        ("https://named.test/", None, ""),
        ("https://new.test", "", ""),
    ]
    pages_df = make_df(spark, rows, "url string, html string, wrapper string")
    assert_same_rows(
        extract_main_text(pages_df, infer_wrappers(pages_df)),
        [(*row, row[-1]) for row in rows],
    )


def make_pages_df(spark, pages: list[tuple[str, str]]):
    rows = [(f"https://large.test/{index}", *page) for index, page in enumerate(pages)]
    return make_df(spark, rows, "url string, html string, expected string")


def find_extraction_mismatches(pages_df) -> list[tuple]:
    return collect_rows(
        extract_main_text(pages_df, infer_wrappers(pages_df))
        .where("text != expected")
        .select("url", "text")
    )


def test_learns_rare_layouts_on_large_host(spark):
    layouts = ["named"] * 900 + ["cryptic", "captioned"] * 20
    assert not find_extraction_mismatches(
        make_pages_df(
            spark,
            [make_page_and_text(layout, seed) for seed, layout in enumerate(layouts)],
        )
    )


def test_selects_matching_layout_among_many_variants(spark):
    pages = [make_page_and_text("cryptic", seed) for seed in range(800)]
    variants = [
        (page.replace("class=", f"class=v{seed % 40}"), text)
        for seed, (page, text) in enumerate(pages)
    ]
    assert not find_extraction_mismatches(make_pages_df(spark, variants))


def test_handles_all_layouts_on_single_host(spark):
    assert not find_extraction_mismatches(
        make_pages_df(
            spark,
            [
                make_page_and_text(layout, seed)
                for seed, layout in enumerate([*LAYOUTS] * 60)
            ],
        )
    )


def test_removes_boilerplate_when_one_training_page_has_extra_notice():
    pages = [make_page_and_text("cryptic", seed) for seed in range(30)]
    outlier_page = make_page_and_text("cryptic", 99)[0].replace(
        "<div class=bb>", "<div class=bb><div class=ss>Old</div><h5>x</h5>"
    )
    for sample_size in (6, 30):
        wrapper = learn_wrapper(
            [*(page for page, _ in pages[:sample_size]), outlier_page]
        )
        assert [extract_page_text(page, wrapper) for page, _ in pages] == [
            text for _, text in pages
        ]


def test_removes_boilerplate_when_one_training_page_has_different_notice():
    pages = [make_page_and_text("cryptic", seed) for seed in range(30)]
    outlier_page = make_page_and_text("cryptic", 99)[0].replace(
        "your friends", "nobody"
    )
    wrapper = learn_wrapper([outlier_page, *(page for page, _ in pages)])
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_near_duplicates_count_once_across_large_host(spark):
    page, text = make_page_and_text("named", 0)
    near_duplicates = [
        (page.replace("<form>", f"<h4>v{n}</h4><form>"), f"{text}\n\nv{n}")
        for n in range(300)
    ]
    assert not find_extraction_mismatches(
        make_pages_df(
            spark,
            near_duplicates * 2
            + [make_page_and_text("named", seed) for seed in range(1, 9)],
        )
    )


def test_wrapper_ignores_generated_ids_and_is_independent_of_partitioning(spark):
    pages = [make_page_and_text("cryptic", seed) for seed in range(90)]
    pages_df = make_pages_df(
        spark,
        [
            (f"{page}<nav id=n{n}>menu</nav>", text)
            for n, (page, text) in enumerate(pages)
        ],
    )
    [wrapper_row] = collect_rows(infer_wrappers(pages_df))
    assert "nav" not in wrapper_row[-1]
    assert collect_rows(infer_wrappers(pages_df.repartition(5))) == [wrapper_row]
