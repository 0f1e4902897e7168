"""Synthetic test datasets.

All people, addresses, pages and reports are fictional, and much of the text is intentionally malformed.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rosterloom.schemas import FIELDS, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_LONG_NAME = "Maria da Conceição dos Santos Albuquerque de Vas"
_NAMES = [
    *(
        None,
        "",
        " ",
        "A",
        "Al",
        "Ana Lima",
        " ana\xa0 LIMA\n",
        "Ana Lina",
        "Anna Linna",
        "Ana Lim",
    ),
    *(
        "José Sá",
        "Jose\N{COMBINING ACUTE ACCENT} Sá",
        "Jose Sa",
        'Bo "B", Jr',
        "🔬 Bo",
        "NA",
    ),
    *(
        _LONG_NAME[:-1],
        _LONG_NAME,
        _LONG_NAME + "co",
        "X" + _LONG_NAME + "c",
        _LONG_NAME + "celos",
    ),
]
_UNIVERSITIES = [
    *(None, "", "\t", "North", "North ", "north", "*", "Süd, Ost"),
    *("🎓", "\N{HALFWIDTH WHITE CIRCLE}"),
]
_AREAS = [
    None,
    "",
    ",",
    "ML",
    "ml,",
    "HTML, ML,ML",
    " AI ;ML,\xa0Graphs",
    "*",
    "C++, 50%",
    "a\\E.",
]
_LABELS = [
    *("Fit Muito Alto", "Fit Alto", "Fit Baixo", "Fit Muito Baixo") * 2,
    *(
        None,
        None,
        "Erro",
        " ERRO\n",
        "N/A",
        "n/a",
        "",
        "\xa0",
        "nan",
        " High ",
        "very  high",
    ),
    *("LOW\t", "Fit Alto ", "Talvez"),
]
_EMAILS = [
    *(
        None,
        None,
        None,
        "n/a",
        "cut@short",
        "mailto:A.b@x.example; c@y.example",
        "a.B@X.example",
    ),
    *(
        "c@y.example,d@y.example",
        "d@y.example e@z.example.",
        "x@@y.example",
        "q@r@s.example",
    ),
]
_REPORTS = [
    *(None, "", "not fit alto; final: Fit Baixo", "FIT MUITO BAIXO", "outfit  alto"),
    "**1. Score (0-100%):** 085%\r\n2. Good: a\n* b\n3. Gaps:\n4. x: **y** \n## 5. Label: Fit Alto",
    "1. Score: 101\n5. Label: muito\n\xa0baixo\n1. Again: 7\n6. More: alto",
    "1. Score: 99999999999999999999\n2 no: dot\n3. no colon\n5.: Fit Muito Alto",
    'intro\r1. Score: 5\n # 1. Score: none\n40 of 100\n4. Verdict: "a", \\ b\n\n',
]
_ERRORS = [
    "",
    "503 busy",
    "RESOURCE_EXHAUSTED",
    "id 14290",
    "Resource Exhausted",
    "429 QUOTA",
]
_ANCHORS = [
    *(
        "Research",
        "my <b>Lab</b>",
        "syllabus",
        "Straße",
        "ab",
        "abc",
        "",
        " <img src=x> ",
    ),
    *("Home", "back to projects", "Sign In", "Team&nbsp;", "papers &amp; talks"),
]
_HREFS = [
    *(
        "p0",
        "p1",
        "./p2",
        "../p3",
        "/a/p1#top",
        "/a/p1#end",
        "x/../p0",
        " p2",
        "p\n1",
        "?q=1",
        "",
    ),
    *(
        "#lab",
        "home",
        "cv.PDF",
        "cv.pdf?x=1",
        "cv.pdf;v=1",
        "mailto:lab@x.example",
        "..",
        "p3;s",
    ),
    *(
        "http://[bad/lab",
        "http://[::1]:80/lab",
        "https://box.com/lab",
        "https://x.com:443/lab",
    ),
    *(
        "//hub.example/lab",
        "https://hub.example/lab",
        "https://my.chirp.example/",
        "gone",
        "p0",
    ),
]
_HTML_NOISE = [
    *(
        "",
        "<nav><nav><a href=/lab>Lab</a></nav>menu</NAV>",
        "<div><footer>foot</div>",
        "</span>",
    ),
    *(
        "<script>if (a<b) x='</p>'</script>",
        "<!-- <a href=/lab>Lab</a> -->",
        "a < b &lt;c&gt;",
    ),
    *(
        "<p>one  two\tthree\N{LINE SEPARATOR}four<br/>",
        "<a name=x>no href</a>",
        "<b> </b><i>\t</i>",
    ),
]
_STAFF_PAGES = [
    (
        "http://d.example/",
        "<a href=js#cv>José  Sá</a><a href=js>JOSÉ SÁ</a><a href=al>Ana Lim</a>",
    ),
    (
        "http://d.example/all",
        "<a href=js>José Sá Jr</a><a href=js>José</a><a href=bo>Bo Ek</a>",
    ),
    (
        "http://d.example/js",
        "<h1>Jose\N{COMBINING ACUTE ACCENT}\xa0Sá</h1>Jr <a href=js>José Sá Jr</a>",
    ),
    ("http://d.example/al", "Ana Lima"),
    ("http://d.example/bo", "Bo Ek"),
]
_HOME_LENGTHS = [0, 300, 600, 1000, 5000, 5001, 16000]
_SUB_PAGE_LENGTHS = [200, 201, 900, 13000]
_FETCH_OUTCOMES = [(200, None)] * 14 + [
    (None, None),
    (600, None),
    (200, ""),
    (403, None),
    (599, None),
]
_HEADER_VARIANTS = {
    "professor": ["nome", "Professor", " PROFESSOR"],
    "universidade": ["university", "Universidade"],
    "area": ["area", "Área", "AREA"],
    "website": ["website", "WebSite", "Website", "website "],
    "email": ["email", "e-mail", ""],
    "fit": ["fit", " FIT ", "Fit"],
    "justificativa": [
        "analise_llm",
        "analise_llm",
        "Analise_LLM",
        "justificativa",
        'a, "b"',
    ],
}


def timestamp_at(minutes=0, **timedelta_kwargs):
    """Return ``BASE_TIMESTAMP`` plus the given offset."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes, **timedelta_kwargs)


def build_arrow_table(name, records):
    columns = (column.split(" ") for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(records), pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def write_dataset(output_dir, **tables):
    """Write every table as Parquet, leaving omitted ones empty, and return the directory as a string."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate tables with nulls, ties, duplicates, boundary values and skew (a third of rows on one key)."""
    return _EdgeCaseTableGenerator(random.Random(seed)).tables()


class _EdgeCaseTableGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.pick = rng.choice
        self.homes = [f"https://s{n}.example/a/home" for n in range(30)] + [
            "http://t.io"
        ]
        self.websites = [
            *self.homes * 3,
            *(
                home + suffix
                for home in self.homes[:4]
                for suffix in ("/", "// ", "#me", "#you")
            ),
            *(
                None,
                None,
                "",
                " ",
                "/",
                "see http",
                "HTTP://S1.EXAMPLE",
                "https://never.example",
            ),
        ]

    def tables(self):
        return {
            "roster": [{"row_id": 3 * n - 9, **self.person()} for n in range(180)][
                ::-1
            ],
            "batch_files": [self.batch_file(n) for n in range(40)],
            "page_fetches": self.log("fetch_id", self.fetches()),
            "redirects": self.log("hop_id", self.redirects()),
            "model_calls": self.log("call_id", [self.call() for _ in range(300)]),
            "saved_results": self.log("result_id", [self.result() for _ in range(300)]),
            "scoring_models": [
                {"model_name": name, "fallback_rank": rank}
                for name, rank in zip("cba", (1, 5, 5))
            ],
            "blocked_domains": [{"suffix": "chirp.example"}, {"suffix": "s7.example"}],
            "candidate_profiles": [
                {
                    "profile_id": 7,
                    "role_text": "{role}",
                    "profile_text": "100% w1 W2\nw1 lab %s",
                },
                {"profile_id": 1 << 40, "instructions": "\\n $1"},
            ],
            "filter_selections": [self.selection(n) for n in range(25)],
        }

    def skewed(self, values):
        return values[0] if self.chance.random() < 1 / 3 else self.pick(values)

    def moment(self):
        return timestamp_at(
            30 * self.chance.randrange(8),
            days=self.pick([0, 0, 3]),
            seconds=self.pick([0, 0, 10]),
        )

    def log(self, id_column, entries):
        self.chance.shuffle(entries)
        records = [{id_column: n, **entry} for n, entry in enumerate(entries)]
        return (
            records + self.chance.sample(records, len(records) // 5) + records[:1] * 20
        )

    def person(self):
        field_options = (
            _NAMES,
            _UNIVERSITIES[3:4] * 5 + _UNIVERSITIES,
            _AREAS,
            None,
            _EMAILS,
            _LABELS,
            _REPORTS,
        )
        return {
            field: self.pick(options) if options else self.skewed(self.websites)
            for field, options in zip(FIELDS, field_options)
        }

    def batch_file(self, index):
        fields = self.chance.sample(FIELDS * 2, self.chance.randint(1, 10))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n", "\n\n"]))
        writer.writerow(self.pick(_HEADER_VARIANTS[field]) for field in fields)
        for _ in range(self.pick([0, 3, 8])):
            new_website = {
                "website": f"http://new{self.chance.randrange(12)}.example"
                + self.pick(["", "/"])
            }
            person = {**self.person(), **self.pick([{}, new_website])}
            writer.writerow(
                [person[field] for field in fields][: self.pick([2, 99, 99, 99])]
            )
        content = buffer.getvalue()
        edge_cases = [
            "",
            "\N{BYTE ORDER MARK}\r\n",
            content + '"open,\n',
            content + "," * 10,
            content.rstrip("\r\n"),
        ]
        near_miss_names = ["Novos_%d.csv", "novosX%d.csv"]
        name_template = self.pick(
            ["professores_data%d.csv", "novos_%d é+%%20.csv"] * 5 + near_miss_names
        )
        csv_text = self.pick(
            [content] * 12 + ["\N{BYTE ORDER MARK}" + content] * 3 + edge_cases
        )
        return {
            "file_name": name_template % index,
            "modified_at": self.moment(),
            "csv_text": csv_text,
        }

    def page(self, lengths):
        links = "".join(
            self.pick(['<a href="%s">%s</a>', "<li><A title='a>b' HREF = '%s'>%s</li>"])
            % (self.pick(_HREFS + self.homes[:6]), self.pick(_ANCHORS))
            for _ in range(self.pick([0, 2, 14, 25]))
        )
        length = self.pick(lengths)
        text = " ".join(f"w{self.chance.randrange(40)}" for _ in range(length))[:length]
        return self.pick(
            [None]
            + [f"{self.pick(_HTML_NOISE)}<p>{text}</p>{links}{self.pick(_HTML_NOISE)}"]
            * 12
        )

    def fetches(self):
        sub_page_urls = [
            home.replace("home", f"p{n}") for home in self.homes[:25] for n in range(3)
        ]
        urls = [*self.homes, *sub_page_urls, "https://hub.example/lab", "see http"]
        urls += [self.skewed(urls) for _ in range(120)]
        entries, html_by_url = [], {}
        for url in urls:
            new_html = self.page(
                _HOME_LENGTHS if url in self.homes else _SUB_PAGE_LENGTHS
            )
            prev_html = html_by_url.get(url, new_html)
            html_by_url[url] = (
                None
                if url == "http://t.io"
                else self.pick([new_html, prev_html, f"{prev_html}<hr>"])
            )
            status, error = self.pick(_FETCH_OUTCOMES)
            entries.append(
                {
                    "url": url,
                    "host": self.skewed(
                        ["big.example", None, "", "a.example", "A.example"]
                    ),
                    "fetched_at": self.moment(),
                    "http_status": status,
                    "error_text": "not a valid address" if url == "see http" else error,
                    "elapsed_ms": self.pick([None, 0, 5, 80, 2**31 - 1]),
                    "html": html_by_url[url],
                }
            )
        return entries + [
            {"url": url, "fetched_at": timestamp_at(), "html": html}
            for url, html in _STAFF_PAGES
        ]

    def redirects(self):
        hops = [(self.homes[n], f"r{n}") for n in range(12)] + [
            (f"r{n}", f"r{n + 1}") for n in range(35)
        ]
        hops += [(self.homes[12], self.homes[12]), (self.homes[13], self.homes[12])]
        hops += [
            (self.pick(self.homes[14:24]), self.pick([None, *self.homes[14:]]))
            for _ in range(30)
        ]
        return [
            {"from_url": src, "to_url": dst, "seen_at": self.moment()}
            for src, dst in hops
        ]

    def call(self):
        boundary_values = [None, 0, 1, 2**31 - 1]
        return {
            "run_id": self.skewed(range(12)),
            "website": self.skewed(self.websites) or "",
            "model_name": self.pick("abcZ"),
            "called_at": self.moment()
            + timedelta(microseconds=self.pick([0, 0, 1, 1999])),
            **{
                name: self.pick(boundary_values)
                for name in ("latency_ms", "prompt_tokens", "output_tokens")
            },
            "finish_reason": self.pick([None, "SAFETY"]),
            "response": self.pick(_REPORTS),
            "error_text": self.pick([None] * 14 + _ERRORS[:3] * 3 + _ERRORS),
        }

    def result(self):
        return {
            "row_id": self.skewed([6, 1, *range(-9, 120, 3)]),
            "saved_at": self.moment(),
            "fit": self.pick(_LABELS + ["Erro"] * 12),
            "justificativa": self.pick(_REPORTS),
        }

    def selection(self, index):
        def sample_filter(values):
            return self.pick(
                [None, None, [], [None], *[self.chance.choices(values, k=6)] * 4]
            )

        filters = {
            "fits": sample_filter(_LABELS),
            "areas": sample_filter(_AREAS),
            "universities": sample_filter(_UNIVERSITIES),
        }
        return {"selection_id": index << 30, **filters, "professor": self.pick(_NAMES)}
