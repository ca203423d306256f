"""Page classification: the description element of a catalog page and its planet type.

Extracting the description needs a real HTML tokenizer (nesting, comments,
script and style content, entities), which Spark SQL lacks, so it is the one
vectorised Python UDF of the library.  It runs on Arrow batches of the pages
table; the keyword test that turns a description into a label stays in the JVM.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.schemas import PAGE_KEYWORD_LABELS, UNKNOWN

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
))
# Elements whose text is code, not page text.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))
# Elements whose content holds no markup, so that only their own end tag ends them.
RAW_ELEMENTS = frozenset((
    "script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext"))
DOCTYPE = re.compile("<!doctype html>", re.IGNORECASE)
# A run of text and the tag behind it, if that is written plainly.
PLAIN_TAG = re.compile(r'([^<]*)<(/?)([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&<>]*")*)>')
RAW_TEXTS = {tag: re.compile(f"[^<]*</{tag}>") for tag in ("script", "style", "title")}
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')


class _Done(Exception):
    pass


class DescriptionParser(HTMLParser):
    """Collects the text of the first `target` element inside a `container.token` element.

    Text pieces are the text runs between markup, each stripped of surrounding
    white space; empty pieces are skipped.  Comments and the content of script,
    style and template elements are neither markup nor text.  An end tag closes
    the innermost open element of its name, and an end tag with no open element
    of that name is ignored.
    """

    def __init__(self, container: str = "div", token: str = "custom-field", target: str = "span"):
        super().__init__(convert_charrefs=True)
        self.container, self.token, self.target = container, token, target
        self.stack: list[tuple[str, bool]] = []
        self.open_containers = 0
        self.capture_depth: int | None = None
        self.pieces: list[str] = []
        self.pending: list[str] = []
        self.found = False

    def feed_page(self, html: str) -> None:
        """Parse a whole page.  Its plainly written beginning is read tag by tag, which takes a fraction of the time."""
        start = DOCTYPE.match(html)
        at = start.end() if start else 0
        while plain := PLAIN_TAG.match(html, at):
            text, closing, tag, attributes = plain.groups()
            if closing and attributes:
                break
            if tag in RAW_ELEMENTS and not closing and not (tag in RAW_TEXTS and RAW_TEXTS[tag].match(html, plain.end())):
                break
            if text:
                self.handle_data(text if self.capture_depth is None else unescape(text))
            if closing:
                self.handle_endtag(tag)
            else:
                self.handle_starttag(tag, PLAIN_ATTRIBUTE.findall(attributes) if tag == self.container else [])
            at = plain.end()
        self.feed(html[at:])
        self.close()

    def _flush(self) -> None:
        if self.pending:
            piece = "".join(self.pending).strip()
            self.pending = []
            if piece:
                self.pieces.append(piece)

    def _has_token(self, attrs) -> bool:
        classes = None
        for name, value in attrs:
            if name == "class":
                classes = value
        return classes is not None and self.token in classes.split()

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        is_container = tag == self.container and self._has_token(attrs)
        if self.capture_depth is None and tag == self.target and self.open_containers > 0:
            self.found = True
            self.capture_depth = len(self.stack)
        self.stack.append((tag, is_container))
        if is_container:
            self.open_containers += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                break
        else:
            return
        while len(self.stack) > i:
            _, was_container = self.stack.pop()
            if was_container:
                self.open_containers -= 1
        if self.capture_depth is not None and len(self.stack) <= self.capture_depth:
            raise _Done

    def handle_data(self, data):
        if self.capture_depth is None:
            return
        if self.stack and self.stack[-1][0] in NON_TEXT_ELEMENTS:
            return
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if self.capture_depth is not None and data.startswith("CDATA["):
            self.pending.append(data[len("CDATA["):])
            self._flush()


def extract_description_text(html: str | None, container: str = "div", token: str = "custom-field",
                             target: str = "span") -> str | None:
    """Lower-cased joined text of the first matching element, or None when there is none."""
    if html is None:
        return None
    parser = DescriptionParser(container, token, target)
    try:
        parser.feed_page(html)
    except _Done:
        pass
    if not parser.found:
        return None
    parser._flush()
    return "".join(parser.pieces).lower()


def description_udf(container: str = "div", token: str = "custom-field", target: str = "span"):
    """Vectorised UDF: html string column -> description string column."""

    @F.pandas_udf(T.StringType())
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: extract_description_text(h, container, token, target)
                        if isinstance(h, str) else None)

    return extract


def extract_description(html: Column, container: str = "div", token: str = "custom-field",
                        target: str = "span") -> Column:
    """Description text of a page (see DescriptionParser), lower-cased; NULL when absent."""
    return description_udf(container, token, target)(html)


def classify_description(description: Column) -> Column:
    """First keyword label, in list order, found as a substring; else 'Unknown'."""
    expr = None
    for label in PAGE_KEYWORD_LABELS:
        hit = description.contains(label.lower())
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN)), F.lit(UNKNOWN))
