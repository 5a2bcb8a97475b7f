"""Folders of zipped repositories, texts and wiki dumps as one document table."""

import io
import os
import time
import zipfile
from xml.sax.saxutils import escape

from tessera.jobs import builds


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return out.getvalue()


def write(root, name, data):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as f:
        f.write(data)


def page(title, text, ns=0, extra=""):
    return f"<page>\n <title>{escape(title)}</title><ns>{ns}</ns><id>1</id>{extra}<revision><text xml:space='preserve'>{escape(text)}</text></revision></page>"


def fill(tmp_path):
    """Made-up files, and the documents they hold."""
    root, want = str(tmp_path), []
    code = zipped([("a/", b""), ("a/A.java", b" \n class A {} \x01"), ("a/b.txt", b"no"), ("a/B.java", "é\xff".encode("latin-1")), ("c.JAVA", b"no")])
    for place in ("x/one.zip", "y/one.zip", "two.zip"):
        write(f"{root}/zips", place, code)
        want.append(("zip", place[-7:], " class A {} ��"))
    write(f"{root}/zips", "cut.zip", code[:-60])
    want.append(("zip", "cut.zip", " class A {} ��"))
    write(f"{root}/zips", "broken.zip", b"no archive")
    want.append(("zip", "broken.zip", ""))
    for i, text in enumerate(["", "  two\r\nlines \n", "ü" * 100_000]):
        write(f"{root}/texts", f"{i}.txt", text.encode())
        want.append(("text", f"{i}.txt", text))
    pages = [page("A & B", "  text with </page> in it\n "), page("A & B", "again"), page("Talk", "t", 1), page("R", "r", 0, "<redirect title='A'/>"),
             page("M (disambiguation)", "m"), page("Empty", "  ")] + [page(f"P{i}", "many words " * 500) for i in range(300)]
    write(f"{root}/dumps", "wiki.xml", ("<mediawiki>\n" + "\n".join(pages) + "\n</mediawiki>\n").encode())
    want += [("wiki", "A & B", "  text with </page> in it\n "), ("wiki", "A & B", "again")] + [("wiki", f"P{i}", "many words " * 500) for i in range(300)]
    return {k: f"{root}/{k}" for k in ("zips", "texts", "dumps")}, sorted(want)


def rows(table):
    return sorted(tuple(r) for r in table.select("kind", "name", "text").collect())


def test_archives_of_one_name_stay_apart(spark, tmp_path):
    names = [" ".join("name" + chr(97 + j) for j in range(26) if (i + j) % 4) for i in range(24)]
    table = [(f"{i % 2}/r{i // 2}.zip", bytearray(zipped([("A.java", n.encode())]))) for i, n in enumerate(names)]
    spark.createDataFrame(table, "path string, content binary").write.parquet(f"{tmp_path}/repo_archives.parquet")
    spark.createDataFrame([("class", "language")], "word string, list string").write.parquet(f"{tmp_path}/reserved_words.parquet")
    assert builds.repo_lsa_build(spark, str(tmp_path), out=f"{tmp_path}/model", k=5).count() > 0
    factors = spark.read.parquet(f"{tmp_path}/model/repo_factors")
    assert factors.select("path").distinct().count() == 24 and factors.select("repo").distinct().count() == 12
