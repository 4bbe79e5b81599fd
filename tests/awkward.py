"""A small edge-case dataset. All text, including the deliberately corrupted files, is synthetic test data."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from hantally.sources.tables import SCHEMAS
from tests.frames import make_arrow_table

LEXICON = "股份有限公司 股份有限 股份 有限公司 有限 限 公司 上市 上市公司 家公 公告 公司公告 a股 亿元 季度 一季度 二十".split()
UNIT_WORDS = "家 元 年 月 日 只".split()
STOP_WORDS = "的 一 a 0 1 2 3 4 5 6 7 8 9".split()

EDGE_CASE_ENTRIES = [
    None,
    "",
    " 公司",
    "公,司",
    "ipo",
    "Ｋ线",
    "公司",
    "哈哈",
    "十",
    "三五",
    "元",
    "2号线",
    "〇〇",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "\x01\x1f",
    "\u3000",
    "，。！",
    "Ａ股涨ＴＦＴ－ＬＣＤ１，２３４",
    "公\n司\r\n上市\r",
    "哈哈哈哈",
    "İK线 📈公司𠮟上市㐀 é Жук ٣",
    "\ufeff公司\u200b公告\u2028股份",
    "十三五 三五 二〇二四年 〇〇七 万元 五万元",
    "1,2.3,4..5,,6 a.b-c+ -k++ 4. 007 a_b@c",
    "股份有限公司公告" * 40,
]
START_TIME = datetime(2024, 1, 25)


def build_tables():
    rng = random.Random(7)
    rare_chars = [chr(0x6000 + offset) for offset in range(900)]
    common_words = [
        *LEXICON,
        "10家",
        "3.75亿元",
        "二十八只",
        "的",
        "，",
        " ",
        "TFT-LCD",
        "1,242.18",
        "p2p",
        "k线",
        "2号线",
    ]

    def make_sentence(*boosted_words):
        pool = [*common_words, *boosted_words * 8]
        words = [
            rng.choice(pool) if rng.random() < 0.6 else rng.choice(rare_chars)
            for _ in range(rng.randint(1, 9))
        ]
        if rng.random() < 0.05:
            words.insert(1, "蓝鲸湾")
        return "".join(words)

    tables = {
        "lexicon": [(word,) for word in LEXICON + EDGE_CASE_ENTRIES + ["从未出现"]],
        "unit_words": [
            (word,)
            for word in [*UNIT_WORDS, None, "", "%", "家", "万元", "元整", "Ｋ米"]
        ],
        "stop_words": [
            (word,) for word in [*STOP_WORDS, None, "", "ＬＣＤ", "有限公司", "的 "]
        ],
        "watch_words": [
            (word,)
            for word in [
                "公司",
                "Ａ股",
                "公司",
                "的",
                "蓝鲸湾",
                "tft",
                None,
                "",
                "哈哈",
            ]
        ],
        "corpus_lines": _make_corpus_lines(rng, make_sentence),
        "text_files": _make_text_files(make_sentence),
        "file_changes": _make_file_changes(make_sentence),
        "partial_counts": _make_partial_counts(rng),
        "saved_listings": _make_saved_listings(),
        "dictionary_edits": _make_dictionary_edits(),
        "count_requests": _make_count_requests(),
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "The Über-Straße, the END.",
        "The Über-Straße, the END.",
        make_sentence(),
    ]
    tables["documents"] = [
        (n, text, ["en", None, "EN"][n % 3], "web", 0) for n, text in enumerate(texts)
    ]
    tables["line_labels"] = _make_line_labels(rng)
    return tables


def make_random_case(seed):
    """Generate random texts and word lists from an alphabet small enough to produce every kind of overlap."""
    rng = random.Random(seed)

    def random_strings(count, max_length, alphabet):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        ]

    texts = random_strings(300, 200, "甲乙丙丁戊甲乙丙一十〇aＡé12.,-+ \n📈İ")
    lexicon = [
        word
        for word in random_strings(90, 5, "甲乙丙丁戊一十〇a1")
        if word not in "丙丁戊"
    ]
    return (
        texts,
        lexicon,
        random_strings(12, 2, "甲丙丁十a"),
        random_strings(5, 2, "甲乙一a1"),
    )


def write_data_folder(data_dir, tables):
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
            row_group_size=100,
        )
    return str(data_dir)


def _make_corpus_lines(rng, make_sentence):
    boosted_words = {
        "wire": ("公告",),
        "Wire": ("上市公司",),
        "desk": ("季度", "p2p"),
        None: ("亿元",),
        "": (),
        "full": (),
    }
    corpora = rng.choices(list(boosted_words), weights=[8, 2, 3, 2, 1, 1], k=320)
    texts = [(corpus, make_sentence(*boosted_words[corpus])) for corpus in corpora]
    texts += [("wire", text) for text in EDGE_CASE_TEXTS] + [
        ("silent", None),
        ("apart", "zzz"),
        ("desk", texts[0][1]),
    ]
    rows = []
    for line_id, (corpus, text) in enumerate(texts, start=-3):
        published_at = START_TIME + timedelta(
            days=rng.choice([0, 1, 2, 3, 7, 8, 9, 20]), hours=3 * rng.randrange(8)
        )
        delay = timedelta(
            hours=rng.choice([-2, 0, 1, 1, 24, 100]), microseconds=rng.choice([0, 0, 1])
        )
        rows.append(
            (
                line_id,
                corpus,
                None if line_id % 29 == 0 else published_at,
                published_at + delay,
                text,
            )
        )
    rows.append((2**60, "wire", START_TIME - timedelta(days=3), START_TIME, None))
    return rows + rng.sample(rows, 15) + [rows[5]] * 40


def _make_line_labels(rng):
    """Generate random word boundaries, some duplicated, unsorted or out of range. Every topic is null."""
    rows = [
        (line_id, None, rng.choices(range(25), k=10)) for line_id in range(0, 340, 2)
    ]
    return [*rows, (1, None, None), (3, None, []), (5, None, [None, 2])]


def _make_text_files(make_sentence):
    contents = [
        None,
        b"",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf \r\n\r\n",
        b"a\r\nb\rc\n\nd",
        "\ufeff公司\r上市\r".encode(),
        "股份有限公司公告\n10家公司".encode("gbk"),
        "公司".encode() + b"\xff\xfe" + "上市\ufffd\n公告".encode()[:-1],
        b"\xed\xa0\x80 \xc0\xaf\nok\n\xe5\n\x85",
        "\ufffd公司\u2028上市\x85股份\x0b公告\n".encode(),
    ]
    contents += [
        "\n".join(make_sentence() for _ in range(6)).encode() for _ in range(8)
    ]
    directories = ["/in/a", "/in/b", "/in/a/deep"]
    rows = [
        (f"{directories[n % 3]}/报告 ({n}).txt", START_TIME, content)
        for n, content in enumerate(contents)
    ]
    return [*rows, ("no-folder.txt", START_TIME, contents[-1])]


def _make_file_changes(make_sentence):
    later = START_TIME + timedelta(hours=1)
    rows = [
        (1, "/in/b/报告 (10).txt", "put", later, make_sentence().encode()),
        (2, "/in/b/报告 (10).txt", "put", START_TIME, "过时".encode()),
        (3, "/in/a/报告 (12).txt", "put", later, "先写".encode()),
        (4, "/in/a/报告 (12).txt", "delete", later, "不算".encode()),
        (5, "/in/unknown.txt", "delete", later, None),
        (6, "/in/new.txt", "delete", START_TIME, None),
        (7, "/in/new.txt", "put", later, "新公司 new".encode() + b"\xe5"),
        (8, "/in/b/报告 (13).txt", "PUT", later, b"ignored"),
        (9, "/in/b/报告 (4).txt", "put", START_TIME - timedelta(days=9), None),
    ]
    return [*rows, rows[0]]


def _make_partial_counts(rng):
    rows = [
        (batch_id, rng.choice(LEXICON), rng.randint(1, 3))
        for batch_id in range(5)
        for _ in range(12)
    ]
    edge_cases = [
        (None, 1),
        ("", 2),
        ("公司", None),
        ("公司", -5),
        ("零", 0),
        ("Ａ", 1),
        (" a ", 1),
        ("1,2:3", 1),
        ("两\n行", 4),
    ]
    edge_cases += [
        ("回\r", 1),
        ("制\t表", 1),
        ("大", 2**31 - 1),
        ("大", 1),
        ("满", 2**31 - 1),
        ("𠮟", 1),
        ("ｚ", 1),
        ("长" * 5000, 1),
    ]
    return rows + [(9, word, cnt) for word, cnt in edge_cases] + rows[:3]


def _make_saved_listings():
    runs = {
        (1, "tuple"): [
            "(公司,9)",
            "(1,242.18,7)\r",
            "(上市公司,7)",
            "(上市,5)",
            "((x),005)",
            "(十三五,4)",
            "(三五,1)",
        ],
        (4, "tsv"): [
            "1\t公司",
            "2\t上市公司公司",
            "2\ta\tb",
            "7\t上市公司",
            "7\t公司",
            "x\ty",
            "3\t",
            None,
        ],
        (5, "colon"): [
            "INFO done",
            ":3",
            "a:-1",
            "a:2147483648",
            "a:1.0",
            "a: 1",
            "a:１",
            "a:1\r\r",
            "",
        ],
        (9, "colon"): ["公司:3", "12:30:2147483647", "两\n行:2", "a:" + "0" * 30 + "2"],
        (10, "tuple"): [
            "(12:30,2147483647)",
            "(公司,3)",
            "(a,1)",
            "(,1)",
            "(b,1",
            "(c,1)\n",
            "(d," + "9" * 30 + ")",
        ],
        (11, "csv"): ["公司,3"],
    }
    return [
        (run_id, 2 * n + 1, layout, line)
        for (run_id, layout), lines in runs.items()
        for n, line in enumerate(lines)
    ]


def _make_dictionary_edits():
    early = START_TIME + timedelta(days=2)
    late = START_TIME + timedelta(days=8)
    rows = [
        (1, "lexicon", "蓝鲸湾", "add", early),
        (2, "lexicon", "公告", "add", late),
        (3, "lexicon", "公告", "remove", early),
        (4, "lexicon", "上市", "add", late),
        (5, "lexicon", "上市", "remove", late),
        (6, "lexicon", "Ａ股", "remove", early),
        (7, "stop_words", "公司", "add", late),
        (8, "stop_words", "的", "remove", early),
        (9, "unit_words", "家", "remove", late),
        (10, "lexicon", "家", "add", early),
        (11, "lexicon", "元", "remove", early),
        (12, "lexicon", "没有", "remove", early),
        (13, "lexicon", "a b", "add", early),
        (14, "Lexicon", "股份", "remove", early),
        (15, "lexicon", "股份", "drop", early),
        (16, None, "股份", None, early),
        (17, "lexicon", "", "add", early),
        (18, "stop_words", None, "add", early),
    ]
    return [*rows, rows[0], rows[-1]]


def _make_count_requests():
    requests = [
        (None, None, None, None, None),
        ("full", False, 0, False, 0),
        ("full", False, 2, True, 3),
        ("wire", False, 1, False, 1500),
        ("wire", False, 1, False, 2),
        ("wire", False, 1, False, 2),
        ("WIRE", False, 0, False, 5),
        ("", False, 0, True, 5),
        ("silent", False, 0, False, 5),
        ("desk", False, 400, False, 5),
        ("desk", False, -1, False, -1),
        ("desk", False, 0, False, -1),
        ("desk", True, 0, False, 5),
        ("/in/a", True, 0, False, 7),
        ("/in", True, 0, False, 7),
        ("/in/a/报告 (0).txt", True, 0, False, 7),
        ("/in/a/报告 (12).txt", True, 2, None, 0),
        ("no-folder.txt", True, 0, False, 4),
        ("", True, 0, False, 4),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
