"""Stored pages against Python's own HTML parser."""

from html.parser import HTMLParser

from patent_spark.plans import pages


class _Table(HTMLParser):
    """Texts of the data cells of every table row."""

    def __init__(self, html):
        super().__init__()
        self.rows, self.inside = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        if tag == "td":
            self.rows[-1].append("")
        self.inside = tag == "td" or self.inside and tag != "tr"

    def handle_endtag(self, tag):
        self.inside = self.inside and tag not in ("td", "tr", "table")

    def handle_data(self, data):
        if self.inside:
            self.rows[-1][-1] += data

    def cells(self, least):
        return [[" ".join(cell.split()) for cell in row] for row in self.rows if len(row) >= least]


def test_schedules_give_every_subclass(spark, mid_dir):
    latest = {}
    for row in sorted(spark.read.parquet(f"{mid_dir}/class_page.parquet").collect(), key=lambda row: row.page_id):
        if row.html and "<table summary" in row.html:
            latest[row.code.strip().upper()] = row.html
    want = [(code, k + 1, cells[1], cells[4]) for code, html in latest.items()
            for k, cells in enumerate(cells for cells in _Table(html[html.index("<table summary"):html.index("Start global footer")]).cells(5) if cells[1])]
    got = pages.class_schedules(spark, mid_dir).collect()
    assert want and sorted((row["class"], row.position, row.subclass, row.subclass_description) for row in got) == sorted(want)
    assert all(row.description and row.subclass_number == float(row.subclass) for row in got if row.subclass[0].isdigit())


def test_listings_give_every_hit(spark, mid_dir):
    want = [(row.page_id, int(cells[0]), cells[1].replace(",", ""), cells[-1])
            for row in spark.read.parquet(f"{mid_dir}/listing_page.parquet").filter("html is not null").collect() for cells in _Table(row.html).cells(3)]
    got = pages.result_listings(spark, mid_dir).collect()
    assert want and sorted((row.page_id, row["index"], row.id, row.name) for row in got) == sorted(want)
    assert all(row.total >= row["index"] for row in got)
