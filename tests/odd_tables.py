"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**62 + 1

_random = random.Random(7)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_order(
    order_id, status, traded_at, updated_at, business=1, kind="STORE", member=5
):
    return (
        order_id,
        1,
        business,
        kind,
        10,
        member,
        traded_at and parse_timestamp(traded_at),
        status,
        parse_timestamp(updated_at),
    )


def make_order_line(
    line_id, order_id, name, qty=1, shop=10, item=1, remark=None, day="20151227"
):
    return (line_id, order_id, 1, shop, item, name, qty, 250, remark, day)


def make_card_cell(
    row_key, value, written_at="2015-01-01", family="profile", qualifier="id"
):
    return (row_key, family, qualifier, value, parse_timestamp(written_at))


def make_reading(
    reading_id, station, measurements, chance=0.5, rained=0, sky="clear", haze="low"
):
    attributes = ("winter", sky, "east", "low", haze)
    return (reading_id, station, None, *measurements, *attributes, chance, rained)


def make_loan_line(prefix: str, **overrides: str) -> str:
    """Build a CSV line of ``prefix`` and 48 features, each 0.5 unless overridden as ``f<index>``."""
    return ",".join(
        [prefix, *(overrides.get(f"f{index}", "0.5") for index in range(48))]
    )


def _random_reading(reading_id: int) -> tuple:
    humidity = float(_random.randrange(20, 100, 5))
    measurements = (
        _random.uniform(-5, 30),
        humidity,
        1030 - humidity / 4 + _random.random(),
        0.0,
    )
    return make_reading(
        reading_id, reading_id % 2, measurements, humidity / 100, int(humidity > 60)
    )


def _random_loan_line(loan_id: int) -> str:
    label = loan_id % 2
    return make_loan_line(
        f"{label},{loan_id}",
        f0=f"{label + _random.random():.3f}",
        f1=f'"{_random.randint(-1, 3)}"',
        f2=_random.choice(['"2"', '"5"', "-1"]),
    )


def _random_vector() -> list[float]:
    return [_random.gauss(0, 1) for _ in range(64)]


_DUPLICATE_VECTOR = _random_vector()

EDGE_CASE_ROWS = {
    "trade_orders": [
        make_order(1, "SUCCESS", "2015-01-01 00:00:00", "2015-01-01 00:00:01.000001"),
        make_order(1, "SUCCESS", "2015-01-01 00:00:00", "2015-01-01 00:00:01.000001"),
        make_order(2, "REFUND", "2015-10-15 23:59:59.999999", "2015-10-20"),
        make_order(3, "SUCCESS", "2015-10-16 00:00:00", "2015-10-16"),
        make_order(4, "SUCCESS", "2014-12-31 23:59:59", "2015-01-01"),
        make_order(5, "SUCCESS ", "2015-02-01", "2015-02-01"),
        make_order(6, "success", "2015-02-01", "2015-02-01"),
        make_order(7, None, "2015-02-01", "2015-02-01"),
        make_order(8, "SUCCESS", None, "2015-02-01"),
        make_order(
            9, "SUCCESS", "2015-03-08 02:30:00", "2015-03-08 02:30:00", None, None, None
        ),
        make_order(10, "CLOSED", "2015-04-01", "2015-10-02"),
        make_order(10, "SUCCESS", "2015-04-01", "2015-04-01"),
        make_order(11, "SUCCESS", "2015-05-01", "2015-05-01"),
        make_order(
            11, "PARTIAL_REFUND", "2015-05-02", "2015-10-01", business=2, member=None
        ),
        make_order(12, "SUCCESS", "2015-01-01 12:00:00", "2015-01-02", kind="STORE "),
        make_order(13, "SUCCESS", "2015-01-01 12:00:00", "2015-01-02", kind=""),
        make_order(
            BIG_ID, "SUCCESS", "2015-06-01", "2015-06-01", BIG_ID, '店"\n', BIG_ID
        ),
    ],
    "order_items": [
        make_order_line(1, 1, "绿茶拿铁", 2),
        make_order_line(1, 1, "绿茶拿铁", 2),
        make_order_line(
            2, 1, "绿茶绿茶A1 b2", -1, remark='tab\t"quote"\\n\nnext\rline\x01'
        ),
        make_order_line(3, 2, "", 0, item=None, remark=""),
        make_order_line(4, 2, None, None, shop=None, remark="\\N"),
        make_order_line(5, 10, "红茶", 9),
        make_order_line(6, 11, " 红茶\t", 4, shop=11, day="20151226"),
        make_order_line(7, 404, "𢕬面", 7, shop=11),
        make_order_line(8, 9, "  ", 3, shop=12),
        make_order_line(9, 1, "退\n货\\t", -5, shop=13),
        make_order_line(BIG_ID, BIG_ID, "3D卡", 2**31 - 1, shop=BIG_ID, item=BIG_ID),
        *(
            make_order_line(100 + n, 2, "绿茶", 2**31 - 1, item=2, day="20150101")
            for n in range(11)
        ),
    ],
    "sold_baskets": [
        (basket_id, business, items, day)
        for basket_id, (business, items, day) in enumerate(
            [
                (1, "1,2,3", "20150101"),
                (1, "1,2,3", "20150101"),
                (1, "3,3,1,,2,,", "20150201"),
                (1, "", "20150201"),
                (1, None, "20150201"),
                (2, ",,,", "20150301"),
                (2, " 1,01,-0,+1,1.0,gift,\\N,1\n,１", "20150301"),
                (2, "\\N", "20150301"),
                (None, "1,2", "20150301"),
                (
                    BIG_ID,
                    "999999999999999999,9999999999999999999,𢕬,\uffee",
                    "20150401",
                ),
                *((3, f"1,{n % 3},{n + 10}", "20150401") for n in range(100)),
            ]
        )
    ],
    "shop_totals": [
        *(("a", f"绿茶{qty}", float(qty)) for qty in (1, 2, 3, 50, 52, 100, 120)),
        *(("equal", name, 0.1) for name in ("红茶", "红茶", None)),
        ("one", "", 4.0),
        ("returns", "红茶", -2.0),
        ("returns", "绿茶", -1.0),
        ("zero", "拿铁拿铁", 0.0),
        ("a ", "𢕬面", 3.5),
        ("a", "nan", NAN),
        ("a", "inf", INF),
        ("a", "null", None),
        (None, "绿茶", 1000.0),
        *(("ties", name, 5.0) for name in (None, *"𢕬\uffeebaedcgfih")),
    ],
    "goods": [
        (0, "绿茶拿铁"),
        (1, "红茶红茶"),
        (2, "绿茶 新品"),
        (3, None),
        (4, ""),
        (5, " \t"),
    ],
    "member_purchases": [
        *(
            (member, item, 1 + (member * item) % 12, 12, day)
            for day in ("20151211", "20151218")
            for member in (-3, 1, 2, 3, BIG_ID)
            for item in (1, 2, 3, BIG_ID)
        ),
        (1, 1, 2, 12, "20151218"),
        (1, 1, 30, 10, "20151218"),
        (7, 9, 9, 9, "20151218"),
        (8, 1, 0, 0, "20151218"),
        (None, None, None, None, "20151218"),
        (1, None, 3, 12, "20151204"),
        (2, 2, 2**31 - 1, 10, "20151204"),
    ],
    "rating_lines": [
        (line_number, source, line)
        for line_number, (source, line) in enumerate(
            [
                *(
                    ("train", f"{m},{i},{10 * m + i}.5")
                    for m in range(2, 6)
                    for i in range(4)
                ),
                ("train", "-1,999999999999999999,3"),
                ("train", "2,0,20.5,extra"),
                *(("test", line) for line in ("2,1,22", "2,1,22", "77,1,5", "2,77,5")),
                *(
                    ("train", line)
                    for line in (None, "", "member,item,rating", "1,2", "1;2;3")
                ),
                *(
                    ("test", line)
                    for line in ("1,2,3\n", "1,2,3.", "1,2,1e3", " 1,2,3", "1,٢,3")
                ),
                ("other", "1,2,3"),
            ]
        )
    ],
    "member_cells": [
        make_card_cell("700001-1999999999", b"1"),
        make_card_cell("700001-2000000000", b"2"),
        make_card_cell("700001-2000000000", b"3", "2014-12-20"),
        make_card_cell("700001-3000000000", b"\xff\xfe1"),
        make_card_cell("700001-3000000000", b"3", "2014-12-20"),
        make_card_cell("700001-4000000000", b""),
        make_card_cell("700001-5000000000", b"12\n"),
        make_card_cell("700001-6000000000", b"-3"),
        make_card_cell("700001-6000000001", b"-3"),
        make_card_cell("700001-7000000000", b"404"),
        make_card_cell("700001-7000000000", b"9", family="stats"),
        make_card_cell("700001-7000000000", b"gold", qualifier="tier"),
        make_card_cell("700001-9000000000", b"8"),
    ],
    "articles": [
        (BIG_ID, "绿茶拿铁，红茶绿茶。绿茶拿"),
        (-4, "绿茶拿铁，红茶绿茶。绿茶拿"),
        (3, None),
        (5, ""),
        (6, " \t\n\x00"),
        (9, "A3D卡 3D卡x9\u3000\u00a0e\u0301𢕬面🍜 a.b a-b 冰 水 加"),
        (11, "红茶喝" * 40 + "拿铁绿茶" * 6),
        (12, "喝红茶"),
    ],
    "lexicon": [
        ("绿茶", "n"),
        ("绿茶拿铁", "n"),
        ("拿铁", "n"),
        ("红茶", "n"),
        ("茶绿", "v"),
        ("喝", None),
        ("3D卡", "N"),
        ("𢕬面", "n"),
        ("a.b", "nz"),
        ("冰 水", "n"),
        (" 加", "n"),
        ("", "n"),
    ],
    "weather_readings": [
        *map(_random_reading, range(60)),
        make_reading(100, 7, (1.0, 50.0, 1000.0, 2.0)),
        make_reading(101, 7, (2.0, 50.0, 1001.0, 3.0), sky="", haze=None),
        make_reading(102, 8, (0.0, 0.0, 0.0, 0.0), sky="CLEAR", rained=1),
        make_reading(103, None, (-0.0, 1e-300, 1234.5678901234567, 1e21), chance=1.5),
        make_reading(104, 9, (NAN, INF, -INF, None), chance=NAN),
        make_reading(105, 1, (5.0, 60.0, 1010.0, 1.0), chance=None, rained=None),
        make_reading(BIG_ID, 1, (5.0, 60.0, 1010.0, 1.0), rained=2),
    ],
    "loan_lines": [
        (line_number, source, line)
        for line_number, (source, line) in enumerate(
            [
                *(("training", _random_loan_line(loan_id)) for loan_id in range(40)),
                (
                    "training",
                    make_loan_line("1,not checked", f0="-1.0", f1="2.5", f2="99")
                    + ",,",
                ),
                ("training", make_loan_line("0,", f3='"999999999999999999"')),
                ("training", make_loan_line("2,1", f1='"-9"')),
                ("training", make_loan_line("1,1", f5="NA", f7='"x"')),
                ("training", make_loan_line("1,1") + "\n"),
                ("training", make_loan_line("1")),
                *(
                    ("scoring", line)
                    for line in (None, "", ",,,", "1,2", make_loan_line("1,2"))
                ),
                ("scoring", make_loan_line("abc")),
                ("scoring", make_loan_line("7", f47=" 1")),
                ("scoring", make_loan_line("8", f1='"-5"', f2='"6"', f4='"1"')),
                ("scoring", make_loan_line("8", f1='"-5"', f2='"6"', f4='"1"')),
                ("scoring", make_loan_line("-9", f1='"-1"', f2='"3"') + ","),
                ("other", make_loan_line("1")),
            ]
        )
    ],
    "documents": list(
        enumerate(
            [
                "a  b  ",
                "",
                None,
                "  ",
                "\n",
                "a\r\nb\rc\n\n",
                " a\tb A\u00a0a\u2028",
                "a\r",
            ]
        )
    ),
    "embeddings": [
        *((n, _random_vector(), n % 3) for n in range(20)),
        *((100 - n, _DUPLICATE_VECTOR, None) for n in range(12)),
        (BIG_ID, [0.0] * 64, 1),
        (201, None, 1),
        (202, [1.0] * 63, 1),
        (203, [NAN] + [1.0] * 63, 9),
        (204, [None] + [1.0] * 63, 9),
    ],
}
