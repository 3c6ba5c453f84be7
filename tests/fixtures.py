"""Small invented inputs for the refresh stages (every row is made up)."""

from __future__ import annotations

# The golden pipeline extract: sections, divisions, the short-coded
# division 4*, sub-items, an unmapped code, NULL value, other, totals, an
# empty label and an empty period.  Two ASCII spaces precede the p.
GOLDEN_CSV = """表章項目,事業活動の産業,地域,時間軸（年・四半期・月）,unit,value
売上高,Ｇ情報通信業,全国,2020年1月,百万円,5000
売上高,Ｇ情報通信業,全国,2020年2月,百万円,5100
売上高,37通信業,全国,2020年1月,百万円,1500
売上高,37通信業,全国,2020年10月,百万円,1600
売上高,37通信業,全国,2020年11月  p,百万円,1650
売上高,37通信業,全国,2020年,百万円,18000
売上高,37通信業,全国,2020年1～3月期,百万円,4500
売上高,Ｈ運輸業，郵便業,全国,2020年1月,百万円,4800
売上高,4*航空運輸業，郵便業,全国,2020年1月,百万円,300
売上高,Ｏ教育，学習支援業,全国,2020年1月,百万円,280
売上高,82その他の教育，学習支援業,全国,2020年1月,百万円,280
売上高,82aうち社会教育，職業・教育支援施設,全国,2020年1月,百万円,40
売上高,82bうち学習塾，教養・技能教授業,全国,2020年1月,百万円,200
売上高,75宿泊業,全国,2020年1月,百万円,
売上高,71学術・開発研究機関,全国,2020年1月,百万円,90
売上高,その他,全国,2020年1月,百万円,700
売上高,合計,全国,2020年1月,百万円,31000
売上高,サービス産業計,全国,2020年1月,百万円,30300
売上高,,全国,2020年1月,百万円,1
売上高,37通信業,全国,,百万円,2
"""

# Expected mart of the golden extract, in order (item, area and unit are
# the same on every row and left out).
GOLDEN_MART = [
    ("2020-01-01", None, None, None, "その他", 700),
    ("2020-01-01", "G", "情報通信業", 37, "通信業", 1500),
    ("2020-10-01", "G", "情報通信業", 37, "通信業", 1600),
    ("2020-11-01", "G", "情報通信業", 37, "通信業", 1650),
    ("2020-01-01", "H", "運輸業，郵便業", 46, "航空運輸業，郵便業", 300),
    ("2020-01-01", None, None, 71, "学術・開発研究機関", 90),
    ("2020-01-01", "M", None, 75, "宿泊業", None),
    ("2020-01-01", "O", "教育，学習支援業", 82, "その他の教育，学習支援業", 280),
]


def write_text(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path
