"""Labelled HTML pages held out from decision tree training.

The pages are synthetic. They cover markup with semantic elements, with descriptive class names, and with neither.
Lines prefixed with ``+`` are main content, and lines prefixed with ``-`` are boilerplate.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from netclock.llm.html_blocks import parse_page

_NEWS_PAGE = """
- <header><a href="/">Harbour Times</a><p>News from the coast, every morning since the first ferry ran</p></header>
- <nav><ul><li><a href="/a">Local</a><li><a href="/b">Sport</a><li><a href="/c">Weather</a></ul></nav>
- <div>We store small files on your device to count visits. By reading on you agree that we may do so.</div>
+ <article><h1>New bridge opens a year late</h1>
+ <p>The bridge over the estuary opened on Monday, twelve months after the date that the council had promised.</p>
+ <p>Nobody cheered.</p>
- <div class="ad">Save on winter tyres this week at all four of our branches, with free fitting while you wait.</div>
+ <p>Engineers blame the soft ground, as <a href="/r">a report</a> published in the spring had warned they would.</p>
+ <h2>What it cost</h2><ul><li>Steel</li><li>Concrete and labour</li><li>Two inquiries</li></ul>
+ <p>Tolls start in June.</p><p>More.</p>
- <p><a href="/m">Read next: ferry crews look for other work</a></p>
- <footer>Filed under transport. Corrections are welcome and are listed at the end of each month.</footer></article>
- <section><h2>What readers say</h2><p>I crossed it this morning and have to say that the view alone was worth the
- wait, although the approach road is still a building site and the signs are wrong.</p><p>Too dear.</p></section>
- <footer><p>All rights reserved. No part of this site may be copied without the written consent of the owner.</p>
"""

_RECIPE_PAGE = """
- <div id="top"><a href="/">Slow Kitchen</a></div><div>Free delivery of our new book until Sunday</div>
+ <main><article><header><h1>Bread</h1></header><p>Four ingredients.</p><p>One day.</p>
+ <table><tr><td>Flour</td><td>500 g</td></tr><tr><td>Water</td><td>350 g</td></tr></table>
+ <p>Mix everything, cover the bowl, and leave it in a cool place until the dough has doubled and smells sour.</p>
+ <p>See <a href="/s">the notes on starters</a> first.</p>
+ <blockquote>Patience is the only secret.</blockquote><pre>bake 40 min</pre>
- <ul><li><a href="/p">Print</a></li><li><a href="/e">Send to a friend</a></li></ul>
- <form><p>Get a new recipe in your inbox every Friday, and leave again whenever you like.</p></form>
- <div class="comments"><h3>2 comments</h3><article><p>Mine came out flat the first time, but a hotter oven and a
- tray of water on the bottom shelf made all the difference.</p></article><article><p>Lovely!</p></article></div>
- </article><div><h3>About the author</h3><p>Our baker has taught evening classes for twenty years and lives above
- the shop with two cats and far too many jars.</p></div></main>
- <aside><h3>Popular</h3><p>Our guide to knives, pans and the other few things that a small kitchen needs.</p></aside>
"""

_BLOG_PAGE = """
- <div class="site-header"><h1>Notes from the shed</h1><p>Mostly about bicycles</p></div>
- <div class="cookie-notice">This site uses cookies to remember your settings between one visit and the next.</div>
- <div class="wrap has-sidebar"><div class="breadcrumbs"><a href="/">Home</a> / Repairs</div>
+ <div class="post"><h2>Truing a wheel</h2><p>A wobble of a millimetre is nothing to worry about.</p>
+ <p>Find the spoke nearest to the bend, give its nipple a quarter of a turn, and spin the wheel again to see what
+ has changed before you touch another one.</p><p>Go slowly.</p><p>That is all.</p>
- <div class="share">Share this post with others</div><p><a href="/t">wheels</a>, <a href="/u">tools</a></p></div>
- <div id="comments"><p>I have been doing this wrong for years and always wondered why it only ever got worse.</p></div>
- <div class="sidebar"><p>I mend bicycles at weekends and write down what I learn, in case it helps anyone.</p></div>
- </div><div>Made with plain files and served from a cupboard under the stairs of a house by the railway.</div>
"""

_PLAIN_REPORT_PAGE = """
- <div><a href="/">Start</a></div><div><a href="/n">Latest</a></div><div><a href="/k">Contact us</a></div>
- <div>Signed out</div><div><a href="/l">Log in</a> or <a href="/j">join</a></div>
+ <h1>Dry summer empties the reservoir</h1>
+ <div>The water stands lower than in any year since the valley was flooded, and the walls of the old village have
+ come back into view along the whole of the northern shore.</div>
+ <div>Visitors are asked to keep off the mud.</div>
+ <div>The company says that supplies will last until <a href="/o">October</a> even without rain, provided that
+ households go on using a tenth less than they did last year.</div>
+ <h2>Farms hit hardest</h2>
+ <div>Growers downstream have lost their licences to pump, and many expect to lift only half a crop of potatoes.</div>
+ <div>Prices will rise.</div>
- <div><a href="/1">Ten ways to save water in the garden without losing your lawn or your temper this year</a></div>
- <div><a href="/2">Why the pipes leak</a></div><div>Page 1 of 1</div>
- <div><a href="/p">Privacy</a> | <a href="/t">Terms</a></div><div>&copy; Valley Post</div>
"""

_TABLE_LAYOUT_PAGE = """
- <table><tr><td>Welcome, guest</td></tr><tr><td><a href="/">Index</a><br><a href="/f">Fixtures</a><br>
- <a href="/r">Results</a><br><a href="/h">History of the club</a></td>
+ <td><h2>Minutes of the annual meeting</h2>
+ <p>Thirty members attended, and the accounts were approved without a vote against.</p>
+ <p>The treasurer explained that the roof had taken most of the reserve, and that fees would have to go up by two
+ pounds a month unless a sponsor could be found before the start of the season.</p>
+ <p>This was agreed.</p>
+ <p>The meeting then turned to the question of Sunday play, on which <a href="/v">opinions</a> were so evenly divided
+ that the chair put it off until the spring.</p>
+ <p>The meeting closed at nine, and tea was served in the hall.</p></td>
- <td><h3>Links</h3><a href="/x">County league</a><br><a href="/y">Rules</a></td></tr>
- <tr><td>Last changed on Tuesday</td><td><a href="/w">Write to the webmaster</a> about any page that fails</td></tr>
- <tr><td>Visitors: 10412</td></tr></table>
"""

_PLAIN_ESSAY_PAGE = """
- <p><a href="/">Essays</a> &gt; <a href="/w">Walking</a></p>
+ <h1>On maps</h1>
+ <p>A map leaves out nearly everything, and that is what makes it of any use at all.</p>
+ <p>The first one that I owned showed every field wall in the parish, so that it was quicker to look over the gate
+ than to find the place on the sheet.</p>
+ <p>I loved it anyway.</p>
+ <p>Later maps were <a href="/s">smaller in scale</a> and wider in reach, and with each of them I walked further
+ and noticed less than I had before.</p>
+ <h3>Getting lost</h3><p>There is no cure for this but to leave the map at home now and then.</p>
+ <p>An hour of not knowing where you are teaches more about a landscape than a week of following a dotted line
+ from one stile to the next.</p>
- <p><a href="/p">Previous</a> &middot; <a href="/n">Next</a></p><h4>Elsewhere</h4>
- <p><a href="/b">On boots, and why the best pair is always the one that has just fallen apart</a> (4 min)</p>
- <p>Advertisement</p><p><a href="/z">Cheap tents</a></p><p>Copyright the author. All rights reserved.</p>
"""

_LISTING_PAGE = """
- <h1>Archive</h1><ul><li><a href="/1">Council votes to keep the library open on Saturdays</a> 3 May</li>
- <li><a href="/2">School choir wins the regional final for the second year in a row</a> 2 May</li>
- <li><a href="/3">Roadworks</a> 1 May</li></ul><p>Showing 3 of 90</p><p><a href="/o">Older</a></p>
- <h3>Follow us</h3><p><a href="/f">Feed</a></p><p>No more results</p><p>Back to top</p>
"""

_PLAIN_NOTICE_PAGE = """
- <p>This site works best with scripts switched on.</p><p><a href="/">Town hall</a></p><p><a href="/b">Bins</a></p>
+ <h1>Collection days are changing</h1><p>From the first of March, garden waste will be fetched on Thursdays.</p>
+ <p>Other bins keep their days.</p><p>Please put everything out by seven in the morning, with the lid closed and the
+ handle towards the road, and take it in again the same evening.</p>
+ <p>Households that cannot move a bin themselves may ask for help.</p><p>There is no charge for this.</p>
- <p><a href="/c">Find your day</a></p><p><a href="/r">Report a missed bin</a></p>
- <p>Was this page of any use to you?</p><p><a href="/y">Yes</a> <a href="/n">No</a></p>
"""

_PLAIN_LETTER_PAGE = """
+ <p>Dear neighbours, the lane will be closed next week while the drain under it is replaced, and we are sorry for it.
- <p><a href="/m">Map</a></p>
+ <p>Cars can be left in the yard behind the mill, whose owner has kindly agreed to keep the gate open until dark.
+ <p>Walkers may pass.</p>
- <p><a href="/p">Photographs</a></p>
+ <p>If the weather holds, the work should be over by Friday, and we shall put up a note here as soon as we know.
"""

_NOT_FOUND_PAGE = """
- <nav><a href="/">Home</a></nav><div class="notice">The page that you asked for has been moved or taken down, so
- please check the address or try the search box above.</div><footer>A registered company, trading since 1990</footer>
"""

_POEM_PAGE = """
+ <article><p>Frost.</p><p>The gate sticks,<br>the dog will not wait,<br>and the field is all one colour.</p>
+ <p>Later<br>there will be tracks.</p><p>Not yet.</p></article>
"""

_FAQ_PAGE = """
- <nav><a href="/">Help</a></nav>
+ <main><h1>Questions</h1><h2>Can I pay by cheque?</h2><p>No.</p>
- <p><a href="#top">Top</a></p>
+ <h2>Returns</h2><p>Within <a href="/r">thirty days</a> of delivery.</p>
- <p><a href="#top">Top</a></p>
+ <p>Prices include tax.</p>
- <p><a href="#top">Top</a></p>
+ <p>We answer every letter, though in the weeks before the holidays it may take us a few days to do so.</p></main>
"""

_SEMANTIC_MARKUP_PAGES = (
    _NEWS_PAGE,
    _RECIPE_PAGE,
    _BLOG_PAGE,
    _NOT_FOUND_PAGE,
    _POEM_PAGE,
    _FAQ_PAGE,
)
_PAGES = (
    *_SEMANTIC_MARKUP_PAGES,
    _PLAIN_REPORT_PAGE,
    _TABLE_LAYOUT_PAGE,
    _PLAIN_ESSAY_PAGE,
    _LISTING_PAGE,
    _PLAIN_NOTICE_PAGE,
    _PLAIN_LETTER_PAGE,
)


def create_sample_pages_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with each page's markup in ``html`` and its expected main content in ``text``."""
    rows = []
    for page in _PAGES:
        lines = page.strip().split("\n")
        content_blocks = parse_page(
            "\n".join(line[2:] if line[0] == "+" else "<hr>" for line in lines)
        ).blocks
        rows.append(
            {
                "html": "\n".join(line[2:] for line in lines),
                "text": "\n".join(block.text for block in content_blocks),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
