"""Builders for the URLs a crawler requests. They use plain string operations to match the fetched URLs exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscan.settings import DEFAULT_LAYOUT, SiteLayout


def index_url(base_url: Column, layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Build the URL of a shop's index page."""
    return F.concat(base_url, F.lit(layout.index_page))


def build_category_url(
    base_url: Column, href: Column, layout: SiteLayout = DEFAULT_LAYOUT
) -> Column:
    """Build a sidebar link's URL under the shop's catalogue folder, removing every ``../`` from ``href``."""
    path = F.replace(href, F.lit("../"))
    folder = F.when(path.startswith(layout.catalogue_folder), "").otherwise(
        layout.catalogue_folder
    )
    return F.concat(base_url, folder, path)


def build_next_page_url(url: Column, href: Column) -> Column:
    """Build the next page's URL by replacing everything after the last slash in ``url`` with ``href``."""
    return F.concat(F.regexp_replace(url, r"/[^/]*+\z", ""), F.lit("/"), href)
