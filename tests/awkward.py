"""Small tables of edge cases: nulls, ties, duplicates, hot keys, cycles and malformed input.

All texts, names, addresses, passwords and corrupt records are synthetic test data.
"""

import json
import random

from tests.support import make_timestamp

STOP_WORDS = ["a", "and", "don't", "of", "the"]

DATES = [
    "2023-03-04T05:06:07.089-08:00",
    "2023-02-28T23:59:59.999-00:30",
    "2023-03-01T00:00:00.000+13:00",
    "2023-03-01T00:00:00.000Z",
    "1969-12-31T23:59:59.500Z",
    "2023-02-30T10:00:00.000Z",
    "2023-03-04T24:00:00.000Z",
    "2023-03-04T05:06:07Z",
    "2023-03-04T05:06:07.089Z\n",
    "2023-03-04T05:06:07.089+25:00",
    "04/03/2023 05:06",
    "",
    None,
]
AUTHORS = ["Anonymous"] * 5 + [
    "anonymous",
    "Ann",
    "ANN",
    " Ann",
    "İlke",
    "ΟΔΟΣ",
    "😀",
    "ｚ",
    "",
    None,
]
URLS = ["http://hot.example/"] * 4 + [
    "HTTPS://user:secret@Mixed_Case.example:8080/a b?q#f",
    "http://plain.example?x=@y",
    "http:///nohost",
    "ftp://other.example/",
    "not a url",
    "",
    None,
]
MARKUP = [
    "&lt;p>garden roses&lt;/p> &amp;amp; more",
    "&lt;b&gt;compost&lt;/b&gt; heap w1 w2",
    "a<b<i>>c " + "<" * 30 + "deep" + ">" * 30,
    "<script>var t='</p>';</script>seen<STYLE a>\nx > y</style>too",
    "<script>plain</style>rest <scripted>kept</script>",
    "1 < 2 > 0 > -1 < 3",
    "<style>never closed w3",
    "<br\n/>",
    "",
    None,
]


def _random_sentence(rng: random.Random, length: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.45)) % 90}" for _ in range(length))


def blog_posts() -> list[dict]:
    rng = random.Random(1)
    long_text = " ".join(f"e{i} " * (1 + i % 4) for i in range(70))
    texts = [("Welcome!", "This is the first post of a blog")] * 20
    texts += [
        (_random_sentence(rng, 2), _random_sentence(rng, rng.randint(1, 25)))
        for _ in range(30)
    ]
    texts += [
        ("Essay", long_text + suffix)
        for suffix in ("", "", " fin", " end", " fin end w1 " * 6)
    ]
    texts += [
        ("garden", "roses"),
        ("GARDEN garden", "roses, roses"),
        ("garden", "tulips"),
        ("garden", "lilies"),
        ("Don't a_b Café", "İstanbul \u212aelvin &amp; 灯石路"),
        (None, "loneword"),
        ("the of", "and A"),
        ("", ""),
        (None, None),
    ]
    rng.shuffle(texts)
    return [
        {
            "post_id": 10_000_000_000 + 7 * i if i % 5 else -i,
            "blog_id": rng.choice([1, 1, 1, 2, 3, None]),
            "title": title,
            "author": rng.choice(AUTHORS),
            "date_created": DATES[i % len(DATES)],
            "post_url": URLS[i % len(URLS)],
            "post_content": content,
            "crawled_at": make_timestamp(rng.randrange(100)),
        }
        for i, (title, content) in enumerate(texts)
    ]


def raw_posts() -> list[dict]:
    rng = random.Random(2)
    contents = [
        *MARKUP,
        "Welcome! This is the first post of a blog",
        "unheard words only",
    ] * 3
    rows = [
        {
            "entry_id": 0 if i % 3 == 0 else i % 10,
            "blog_id": i % 3,
            "title": rng.choice([None, "", "w1 <b>w4</b>"]),
            "author": rng.choice(AUTHORS),
            "date_created": rng.choice(DATES),
            "comment_count": rng.choice([None, 0, 5]),
            "post_content": content,
            "crawled_at": make_timestamp(i),
        }
        for i, content in enumerate(contents)
    ]
    return rng.sample(rows + rows[:9], len(rows) + 9)


COMMENT_TEXTS = [
    "Nice post!",
    "nice post!",
    "Nice post! ",
    "buy emails, FREE reports on the network",
    "see http://A.example/x, https://u:p@www.b.example:81/ and http://A.example HTTP://c.example",
    "http://@ http://:80 httphttp sellsell mailing",
    "é ｚ 😀",
    " ",
    "",
    None,
]


def blog_comments() -> list[dict]:
    rng = random.Random(3)
    pairs = [("Nice post!", "Anonymous")] * 60
    pairs += [(rng.choice(COMMENT_TEXTS), rng.choice(AUTHORS)) for _ in range(90)]
    pairs += [(_random_sentence(rng, 5) + " cash" * (n % 3), "Ann") for n in range(30)]
    rng.shuffle(pairs)
    rows = [
        {
            "comment_id": rng.randrange(40),
            "blog_id": rng.choice([1, 1, 2, 3]),
            "comment_content": text,
            "published_date": rng.choice(DATES),
            "author": author,
            "crawled_at": make_timestamp(rng.choice([0, 48, 48.001, 500])),
        }
        for text, author in pairs
    ]
    return rows + rows[:10]


def known_spam() -> list[dict]:
    texts = (
        COMMENT_TEXTS[2:]
        + ["easy money easy MONEY http://c.example", "aaaaa aaa ab"] * 3
    )
    return [
        {"comment_content": text, "author": "" if i % 4 else None}
        for i, text in enumerate(texts)
    ]


def _make_export_files(records: list[dict]) -> list[dict]:
    lines = [
        json.dumps(record, ensure_ascii=i % 2 == 0) for i, record in enumerate(records)
    ]
    json_array = "[\n" + ",\n".join(lines) + "\n]"
    bodies = {
        "array.json": json_array,
        "with space+plus%.json": f" \n{json_array}\n\n".replace("\n", "\r\n"),
        "indented.json": json.dumps(records, indent=2),
        "one-line.json": json.dumps(records),
        "cut.json": json_array[:-20],
        "twice.json": json_array + json_array,
        "lines.json": "\n".join(lines) + "\n \t\n",
        "torn.json": f"[\n{lines[0][:9]}\n{lines[0][9:]},\n{lines[1]}{lines[1]}\n{lines[1]} x\n]",
        "commas.json": f"{lines[0]},,\n\t{lines[0]} , \n{lines[0]},{lines[0]}",
        "mixed.json": f"[{lines[0]}, 1]",
        "holed.json": f"[{lines[0]}, null]",
        "object.json": lines[0],
        "empty-array.json": "[ ]",
        "blank.json": " \n",
        "nothing.json": "",
    }
    return [
        {"file_name": name, "written_at": make_timestamp(), "body": body}
        for name, body in bodies.items()
    ]


def post_exports() -> list[dict]:
    records = [
        {
            "id": f"00{i}",
            "title": 'say "hi"\n\\ é😀\u2028',
            "author": AUTHORS[-i],
            "date_created": DATES[i],
            "comment_count": i or None,
            "post_content": content,
        }
        for i, content in enumerate(MARKUP)
    ]
    extra_fields = {
        "Title": 1.5,
        "tags": ["x"],
        "meta": {"id": "inner"},
        "draft": False,
    }
    return _make_export_files(
        [*records, records[0], {}, extra_fields | {"author": "Ann", "post_url": ""}]
    )


def comment_exports() -> list[dict]:
    records = [
        {"comment_content": text, "published_date": DATES[i], "author": AUTHORS[-i]}
        for i, text in enumerate(COMMENT_TEXTS)
    ]
    return _make_export_files([*records, records[0], {"_type": "comment"}])


def _entry_xml(tag: str, content: str, extra_xml: str = "") -> str:
    return f"<entry><id>{tag}</id><content type='html'>{content}</content>{extra_xml}</entry>"


def _feed_xml(
    *entries: str, feed_id: str = "tag:feeds.example,2001:blog-7007001"
) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<feed xmlns="http://ns.example/atom" xmlns:m="http://ns.example/media">'
        f"<id>{feed_id}</id><title>Own</title><author><name>Owner</name></author>"
        f"{''.join(entries)}</feed>"
    )


def make_feed_bodies() -> list[str | None]:
    full_entry = _entry_xml(
        " t1 ",
        "&lt;p&gt;garden roses&lt;/p&gt; &amp;lt;b&amp;gt; buy http",
        "<m:title>Other</m:title><title>\n First \u00a0</title><title>Second</title>"
        f"<published>{DATES[0]}</published><author><email>x</email></author>"
        "<author><name><![CDATA[ A &amp; <B> ]]></name></author>"
        '<link rel="replies" type="application/atom+xml" title="9 Comments"/>'
        "<link title='012 Comments' type='text/html' rel='replies'/>"
        '<link rel="replies" type="text/html" title="7 Comments"/>'
        '<link rel="alternate" type="text/html" href=" http://a.example/?x=1&amp;y=2 "/>',
    )
    replies_template = '<link rel="replies" type="text/html" title="{}"/><link rel="alternate" type="text/html"/>'
    partial_entries = [
        "<entry/>",
        _entry_xml("", "no id here"),
        _entry_xml(
            "t2",
            "garden <!-- aside -->tulips&#13;&#x1F600;",
            replies_template.format("1 Comment"),
        ),
        _entry_xml(
            "t3",
            "<![CDATA[<br><script>x</script>]]>",
            replies_template.format("9" * 20 + " Comments"),
        ),
        _entry_xml(
            "t2",
            "garden lilies",
            "<title> </title><source><title>Inner</title></source>",
        ),
        _entry_xml("Ünï", "garden tulips"),
    ]
    valid_feed = _feed_xml(full_entry, *partial_entries)
    return [
        valid_feed,
        _feed_xml(
            _entry_xml("t1", "garden roses edited"),
            _entry_xml("t4", "garden roses edited"),
        ),
        _feed_xml(_entry_xml("t1", "older version"), feed_id="blog-12.post-3"),
        "\ufeff" + _feed_xml(_entry_xml("t5", "compost")) + "\n<!-- end --> ",
        "<!DOCTYPE feed><feed>" + _entry_xml("t6", "compost heap") + "</feed>",
        "<a:feed xmlns:a='n'><a:entry><a:id>t7</a:id>"
        "<a:title><![CDATA[<a:b>]]></a:title></a:entry></a:feed>",
        _feed_xml(),
        "<feed/>",
        valid_feed[:-3],
        valid_feed[: len(valid_feed) // 2],
        valid_feed + "junk",
        valid_feed + "<feed/>",
        valid_feed + "<other/>",
        " " + valid_feed,
        valid_feed.replace("Owner", "A & B"),
        valid_feed.replace("Owner", "&nbsp;"),
        "<html>" + full_entry + "</html>",
        "<feeds>" + _entry_xml("t8", "wrong root") + "</feeds>",
        "",
        None,
    ]


def feeds(kind: str, first_id: int) -> list[dict]:
    bodies = make_feed_bodies()
    responses = [(200, body) for body in bodies]
    responses += [(404, bodies[0]), (None, bodies[1]), (503, None)]
    return [
        {
            "fetch_id": 100 - i,
            "url": f"https://feeds.example/feeds/{first_id + i // 2 - 1}/{kind}"
            "/default?max-results=4000",
            "fetched_at": make_timestamp(i % 2),
            "status": status,
            "body": body,
        }
        for i, (status, body) in enumerate(responses)
    ]


def site_rules() -> list[dict]:
    classic_layout = {
        "archive_url_selector": "ul.archive-list > li > a ::attr(href)",
        "comment_url_selector": ".comment-link ::attr(href)",
        "comment_content_selector": "#comments-block > dd > p:first-child",
    }
    modern_layout = {
        "archive_url_selector": "#older > li > a ::attr(href)",
        "comment_url_selector": "span.feedback ::attr(href)",
        "comment_content_selector": "div.response > p.said",
    }
    layouts = {
        "a": classic_layout,
        "b": modern_layout,
        "c": classic_layout,
        "unfetched": classic_layout,
        "long": modern_layout,
    }
    return [
        {"url": f"http://{host}.example/", **layout} for host, layout in layouts.items()
    ]


def _previous_link_html(href: str) -> str:
    return f'<div class="prev-post"><a href="{href}">older</a></div>'


def _title(text: str) -> str:
    return f'<h2 class="entry-title"><a href="#">{text}</a></h2>'


def site_pages() -> list[dict]:
    titles = (
        f"<!-- {_title('draft')} --><script>write('{_title('code')}')</script>"
        "<H2 CLASS='big entry-title'>before<A\n href=x><em> R&amp;D&#8217;s</em> after</A></H2>"
        '<h2 class="entry-title">no link</h2><h2 class="entry-title-small"><a>other</a></h2>'
        '<h3 title="a > b" class="entry-title"><a><img src="i.png"></a><a>1 < 2<br>x</a></h3>'
        '<h2 class="Entry-Title"><a>wrong case</a></h2>'
    )
    archives = (
        '<ul class="archive-list"><li><a href="2023/">y</a>'
        '<ul><li><a href="/nested">n</a></li></ul></li>'
        '<li><a name="none">x</a><a href="/2023/#again">y</a></li>'
        '<li><a href="dead">d</a></li></ul>'
    )
    comment_links = (
        '<a class="comment-link" href="../2023/./post.html?a=1&amp;b=2#c">c</a>'
        '<span class="feedback comment-link" href="//b.example"><b>'
        '<a class="comment-link" href="post.html?a=1&amp;b=2">c</a></b></span>'
        '<a class="comment-link" href="">self</a><a class="comment-link" href="/failed">f</a>'
    )
    comments = (
        '<dl id="comments-block"><dd>text<p> first &lt;3<br>more</p><p>second</p></dd>'
        '<dd><br><p>not first</p></dd><dd><!-- x --><p><img src="s.png"></p></dd>'
        "<dd><p><b><i>deep</i></b> rest</p></dd><dd><p>a<!-- splits -->b</p></dd></dl>"
        '<div class="response"><p class="said">buy cash</p>'
        '<div><p class="said">too deep</p></div></div>'
    )
    cross_site_archive = (
        '<ul id="older"><li><a href="//a.example/2023/">x</a></li></ul>'
    )
    fetches = [
        ("http://a.example/", 0, 200, _title("outdated")),
        ("http://a.example/", 1, 200, _title("loses the tie")),
        (
            "http://a.example/",
            1,
            200,
            titles
            + archives
            + _previous_link_html("?page=2")
            + _previous_link_html("/no"),
        ),
        ("http://a.example/", 2, 503, _title("error")),
        ("http://a.example/", 3, 200, None),
        ("http://a.example/?page=2", 0, 200, _previous_link_html("page/3/")),
        (
            "http://a.example/page/3/",
            0,
            200,
            _title("three") * 2 + _previous_link_html("../../../?page=2"),
        ),
        ("http://a.example/2023/", 0, 200, comment_links + _previous_link_html("")),
        ("http://a.example/2023/post.html?a=1&b=2", 0, 200, comments),
        (
            "http://a.example/unlinked.html",
            0,
            200,
            comments + _previous_link_html("#top"),
        ),
        ("http://a.example/failed", 0, 404, comments),
        ("http://a.example/failed", 1, None, None),
        (
            "http://b.example/",
            0,
            200,
            _title("b")
            + cross_site_archive
            + _previous_link_html("http://a.example/page/3/"),
        ),
        ("http://c.example/", 0, 200, ""),
        (
            "http://norule.example/",
            0,
            200,
            titles + archives + comments + _previous_link_html("gone"),
        ),
        ("http://a.example", 0, 200, archives + _previous_link_html("x")),
        ("http://long.example/", 0, 200, _previous_link_html("1")),
    ]
    fetches += [
        (f"http://long.example/{n}", 0, 200, _title(n) + _previous_link_html(n + 1))
        for n in range(1, 70)
    ]
    rows = [
        {
            "url": url,
            "fetched_at": make_timestamp(hours),
            "status": status,
            "body": body,
        }
        for url, hours, status, body in fetches
    ]
    redirects = [
        ("700000", 302, "http://a.example/"),
        ("700000", 302, "http://long.example/5"),
        ("899999", 302, "http://long.example/40"),
        ("800000", 302, "http://nowhere.example/"),
        ("800001", 302, None),
        ("800002", 301, "http://b.example/"),
        ("900000", 302, "http://b.example/"),
        ("0800000", 302, "http://norule.example/"),
    ]
    rows += [
        {
            "url": f"https://feeds.example/next-blog?blogID={blog_id}",
            "fetched_at": make_timestamp(),
            "status": status,
            "redirect_url": target,
        }
        for blog_id, status, target in redirects
    ]
    return [row | {"fetch_id": i} for i, row in enumerate(rows)]


def embeddings() -> list[dict]:
    rng = random.Random(4)
    vectors = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(40)]
    vectors += [[0.5] * 64] * 20
    vectors += [None, [], [1.0] * 63, [1.0] * 65]
    vectors += [
        [0.0] * 63 + [invalid_value]
        for invalid_value in (None, float("nan"), float("-inf"))
    ]
    return [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]


def make_all_tables() -> dict[str, list[dict]]:
    return {
        "blog_comments": blog_comments(),
        "known_spam": known_spam(),
        "blog_posts": blog_posts(),
        "raw_posts": raw_posts(),
        "post_feeds": feeds("posts", 7_007_001),
        "comment_feeds": feeds("comments", 9_000_095),
        "post_exports": post_exports(),
        "comment_exports": comment_exports(),
        "site_pages": site_pages(),
        "site_rules": site_rules(),
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "embeddings": embeddings(),
    }
