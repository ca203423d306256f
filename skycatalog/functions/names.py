"""Name transforms: the join key, the page address and the visualisation address.

The three are deliberately different: the join key folds case and drops white
space and hyphens, the page address lower-cases and turns spaces into hyphens,
and the visualisation address keeps case and turns spaces into underscores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skycatalog.schemas import EXAMPLE_PAGE_BASE, VISUALIZATION_BASE

# Every Unicode white-space character as Python's str.isspace() defines it, which
# includes U+001C..U+001F that Java's \s leaves out, plus the hyphen.
NAME_KEY_PATTERN = r"(?U)[\s\x1c-\x1f-]+"


def name_key(name: Column) -> Column:
    """Lower-case the name and remove all white space and hyphens; NULL stays NULL."""
    return F.regexp_replace(F.lower(name), NAME_KEY_PATTERN, "")


def page_url(name: Column, page_base: str = EXAMPLE_PAGE_BASE) -> Column:
    """Catalog page address: base, lower-cased name with each space as '-', then '/'."""
    return F.concat(F.lit(page_base), F.translate(F.lower(name), " ", "-"), F.lit("/"))


def visualization_url(name: Column) -> Column:
    """Visualisation address: base, then the name with each space as '_', case kept."""
    return F.concat(F.lit(VISUALIZATION_BASE), F.translate(name, " ", "_"))
