"""Token, page, embedding and tool-call jobs against libraries, round trips and brute force."""

import json
import os
import zlib

import numpy as np
import pytest

from cohortlens.llm import arrays, embedding_links
from cohortlens.llm.page_text import extract_text, main_text
from cohortlens.llm.token_counts import with_token_counts
from cohortlens.llm.token_files import TokenFile, token_checksums, write_token_files
from cohortlens.llm.tool_calls import _serialised, link_tool_calls, schema_error

#: Made-up texts that meet the tokenizer's special cases.
TEXTS = [
    None, "", " ", "\n\n a", "a \n b\n\n\nc  ", "it's it'S 's 'stop we'll'd ''s \"'s x'", "<|endoftext|> a<|endoftext|>",
    "ÄÖü ß 你好，世界  １２３ ½ x²", "d\x85e\x1c​ f", "🙂🙂 👨‍👩‍👧", "a" * 3000, "don''t 1's !!!???   ...", "Some words in a row. " * 900,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def token_ids(tokenizer_file):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [e.ids for e in encoded]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(4)


def test_counts_equal_the_tokenizer(documents, tokenizer_file, token_ids):
    rows = with_token_counts(documents, tokenizer_file).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(ids) for i, ids in enumerate(token_ids)}


def test_chunks_of_a_long_text_add_up(tokenizer_file, token_ids, monkeypatch):
    from cohortlens.llm.token_counts import TokenCounter

    monkeypatch.setattr(arrays, "SLICE_CHARS", 37)
    with open(tokenizer_file, encoding="utf-8") as file:
        assert TokenCounter(file.read()).counts(TEXTS).tolist() == [len(ids) for ids in token_ids]


def test_token_files_round_trip(documents, tokenizer_file, token_ids):
    index = write_token_files(documents, tokenizer_file, length=64)
    start, expected = 0, {}
    for i, ids in enumerate(token_ids):
        data = np.array([*ids, 0], "<u4")
        expected[i] = (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    rows = token_checksums(index).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == expected
    row = index.where("doc_id = 12").first()
    assert TokenFile(row.file).tokens(row.offset + 5, 300).tolist() == token_ids[12][5:305]


def test_page_with_marked_article():
    """A made-up page."""
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy &amp; save</div><article><h1>A  title &amp; more</h1><p><b>First.<br><p>Se<i>cond</i>
    part</p><div class="comments"><p>Nice!</p></div><form>Mail <input></form></article><footer>&copy; Us"""
    assert main_text(page) == "A title & more\nFirst.\nSecond part"


def test_unmarked_page_is_told_by_its_words():
    """A made-up page without an article element; the short line follows its neighbours."""
    long = "This is the story of a man who was in the town and had to be at the station by noon. " * 2
    page = f"<div><a href=1>One thing</a> <a href=2>Another</a></div><p>{long}</p><p>Short line.</p><p>{long}</p><div id=footer>{long}</div>"
    assert main_text(page) == "\n".join([long.strip(), "Short line.", long.strip()])


STORY = "This is the story of a man who was in the town and had to be at the station by noon."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article><h1>Title</h1><p>{0}</p></article></div>",
        "<div class='has-sidebar'><main><h1>Title</h1><p>{0}</p></main><div class=sidebar><p>{0}</p></div></div>",
        "<article><div class='elementor-widget'><h1>Title</h1></div><div class='elementor-widget'><p>{0}</p></div></article>",
        "<div class='page has-sidebar'><h1>Title</h1><p>{0}</p><p>{0}</p></div><div class=sidebar><p>{0}</p></div>",
        "<h1>Title</h1><p>{0}</p><p>{0}</p><div class=sidebar><article><p>Short.</p></article></div>",
        "<article><h1>Title</h1><p>{0}</p></article><div id=comments><article class=comment-body><p>{0}</p></article></div>",
    ],
)
def test_wrappers_named_like_furniture_keep_their_article(page):
    """Made-up pages."""
    assert main_text(page.format(STORY)).split("\n")[:2] == ["Title", STORY]
    assert main_text(page.format(STORY)).count(STORY) == max(1, page.count("<p>{0}</p><p>{0}</p>") * 2)


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "<article>a &am b</article>", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "", 4: "a &am b"}


@pytest.mark.parametrize("block", [2048, 16])
def test_embedding_links_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    vectors = [centers[i % 12] + rng.normal(size=8) * (0.02, 0.15, 0.4)[i % 3] for i in range(180)]
    rows = [(i, [float(x) for x in v], i % 12 % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)] + [(300, [0.0] * 8, 0), (301, None, 0), (302, rows[0][1], None)]
    rows += [(303, [float("nan")] * 8, 0), (304, [None] * 8, 0), (305, rows[0][1][:7], 0), (306, [], 0)]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    sound = [r for r in rows if r[0] < 300]
    for i, a, label in sound:
        for j, b, other in sound:
            if i != j and label == other and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], group[i]) for i in links}


@pytest.mark.parametrize("rule", [{"pattern": "^a"}, {"anyOf": [{"const": "a"}]}, {"minLength": 2}, {"$ref": "#/$defs/a"}])
def test_calls_are_not_sound_if_their_schema_cannot_be_checked(rule):
    """A made-up call that breaks or may break the rule."""
    row = {"call_id": "a", "name": "find", "arguments": '{"q": ["b"]}', "level": 0, "n_results": 1, "result": "1"}
    schema = {"type": "object", "properties": {"q": {"type": "array", "items": {"title": "pattern"} | rule}}}
    problem, _ = _serialised(row | {"parameters": json.dumps(schema)})
    assert problem == f"schema has {next(iter(rule))}, which is not checked"


def test_tool_calls(spark):
    """Made-up calls: one uses another's result, two wait for each other, others are unsound."""
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}}
    calls = [
        (1, 3, "b", "find", '{"q": {"$result": "a"}, "n": 2}'),
        (1, 5, "a", "find", '{"q":"é"}'),
        (1, 6, "c", "find", '{"q": {"$result": "d"}}'),
        (1, 7, "d", "find", '{"q": {"$result": "c"}}'),
        (1, 8, "e", "find", '{"n": 9}'),
        (1, 9, "f", "other", "{}"),
        (2, 1, "a", "find", "{"),
        (2, 2, None, None, None),
    ]
    results = [(1, 6, "a", "1"), (1, 4, "b", "2"), (1, 9, "c", "3"), (1, 9, "d", "4"), (1, 9, "e", "5"), (1, 9, "e", "6")]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("find", json.dumps(schema))], "name string, parameters string"),
    ).collect()
    found = {(r.conv_id, r.call_id): (r.level, r.problem) for r in linked}
    assert found == {
        (1, "a"): (0, None),
        (1, "b"): (1, None),
        (1, "c"): (None, "calls wait for each other"),
        (1, "d"): (None, "calls wait for each other"),
        (1, "e"): (0, "arguments.q is missing"),
        (1, "f"): (0, "unknown tool"),
        (2, "a"): (0, "arguments are not JSON"),
        (2, None): (None, "arguments are not JSON"),
    }
    assert {r.json for r in linked if (r.conv_id, r.call_id) == (1, "a")} == {'{"arguments":{"q":"é"},"id":"a","name":"find","result":"1"}'}
    assert schema_error({"q": "x", "n": 9}, schema) == "arguments.n is out of range"
    assert schema_error({"q": True}, schema) == "arguments.q is not string"


@pytest.mark.parametrize("arguments, parameters, problem", [
    ('{"n": 1.0}', '{"properties": {"n": {"type": "integer"}}}', None),
    ('{"n": true}', '{"properties": {"n": {"enum": [1]}}}', "arguments.n is not one of the permitted values"),
    ('{"n": NaN}', "{}", "arguments are not JSON"),
    ("{}", "{not json", "schema is not JSON"),
    ("{}", '{"type": "set"}', "schema has type set, which is not checked"),
    ("{}", '{"required": 5}', "schema has required, which is not checked"),
    ("[" * 100000 + "]" * 100000, "{}", "arguments are nested too deeply"),
    ('{"n": "\\ud800"}', "{}", None),
])
def test_odd_arguments_and_schemas_are_reported(arguments, parameters, problem):
    """Made-up calls and schemas."""
    row = {"call_id": "a", "name": "find", "arguments": arguments, "parameters": parameters, "level": 0, "n_results": 1, "result": "r"}
    found, text = _serialised(row)
    assert found == problem
    text.encode()


def test_levels_follow_long_chains_in_few_jobs(spark):
    """A made-up chain of 1,000 calls, one that waits for itself, and two that share an identifier."""
    rows = [(1, i, f"c{i}", "t", json.dumps({"x": {"$result": f"c{i - 1}"}}) if i else "{}") for i in range(1000)]
    rows += [(2, 0, "s", "t", json.dumps({"x": {"$result": "s"}})), (3, 0, "d", "t", "{}"), (3, 1, "d", "t", json.dumps({"x": {"$result": "e"}})), (3, 2, "e", "t", None)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([], "name string, parameters string")
    spark.sparkContext.setJobGroup("calls", "calls")
    found = {(r.conv_id, r.turn): r.level for r in link_tool_calls(calls, results, tools).collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("calls"))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert [found[1, i] for i in range(1000)] == list(range(1000))
    assert [found[2, 0], found[3, 0], found[3, 1], found[3, 2]] == [None, 1, 1, 0]
    assert jobs < 15 and link_tool_calls(calls.limit(0), results, tools).count() == 0


@pytest.mark.parametrize("sentences", [
    ["Il gatto dorme sul divano rosso davanti alla finestra aperta.", "Poi piove."],
    ["Кошка спит на красном диване перед открытым окном весь долгий день.", "Потом идёт дождь."],
    ["猫在打开的窗户前的红色沙发上睡觉。", "然后下雨了。"],
    ["Cats sleep.", "Then rain falls."],
])
def test_text_without_known_stop_words_is_kept(sentences):
    """Made-up pages in other languages, or of short paragraphs."""
    body = "".join(f"<p>{s}</p>" for s in sentences)
    menu = "<nav><a href='/'>Home</a></nav><ul><li><a href='/a'>One</a><li><a href='/b'>Two</a></ul>"
    assert main_text(f"<html><body>{menu}<div>{body}</div></body></html>") == "\n".join(sentences)


def test_forms_links_and_broken_tags():
    text = "This is the text of the page and it was written for all of the people who like to read it."
    login = "<form><label>Name</label><input name='n'><button>Go</button></form>"
    assert main_text(f"<body><form id='aspnet'><div><p>{text}</p></div></form></body>") == text
    assert main_text(f"<body><form><article><p>{text}</p></article>{login}</form></body>") == text
    assert main_text(f"<body><p>{text}</p>{login}</body>") == text
    linked = "<a href='/r'>The report of the ministry says that all of it was right</a>."
    assert main_text(f"<article><p>{text}</p><p>{linked}</p><p>{text}</p></article>").count("\n") == 2
    assert main_text(f"<p>{text}</p>" + "<a " * 400_000) == text
