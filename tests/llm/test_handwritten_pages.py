"""Main text of pages written by hand in different styles; none of them is learned from.

All pages are made up.  Each part to keep starts with "Keep", all other text does not.
"""

import random
import re
import time

import numpy as np
import pytest

from strata.llm import dom, main_text

STORY = (
    "<p>Keep one. The ferry left the harbour at six, when the fog had lifted a little, and reached the island before noon.</p>"
    "<p>Keep two. Nobody on board had expected the storm, but the captain, who knew these waters well, turned back in time.</p>"
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a><li><a href=/about>About us</a></ul>"

PAGES = {
    "only paragraph in a message": "<div class='message'><p>Keep this. It is the only paragraph on the page, and it says what matters.</p></div>",
    "article with its own header": f"<article><header><h1>Keep title</h1></header>{STORY}</article>",
    "article header with a lead": f"<article><header><h1>Keep title</h1><p>Keep lead, which sums up the story.</p></header>{STORY}</article>",
    "page header and article header": f"<header class=site-header><a href=/>The Daily</a>{MENU}</header><article><header><h1>Keep title</h1></header>{STORY}</article>",
    "empty comment": f"<!--><div id=content>{STORY}</div><!-- end -->",
    "short empty comment": f"<!---><div id=content>{STORY}</div><!-- end -->",
    "comment closed with a bang": f"<!-- old --!><div id=content>{STORY}</div><!-- end -->",
    "menu and footer": f"<nav>{MENU}</nav><main>{STORY}</main><footer><p>All rights reserved</p></footer>",
    "menu without a nav": f"<div class=menu>{MENU}</div><div class=post>{STORY}</div>",
    "nothing named": f"<div>{MENU}</div><div><h1>Keep title</h1>{STORY}</div>",
    "old tables": f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr></table>",
    "cookie notice": f"<div class='cookie-banner'><p>We use cookies.</p><button>Accept</button></div><main>{STORY}</main>",
    "advert inside the article": f"<article>{STORY}<div class=ad><a href=/buy>Buy two lamps today</a></div><p>Keep three. The next ferry sails on Monday.</p></article>",
    "sidebar": f"<div class=wrapper><main>{STORY}</main><aside class=sidebar><h3>Popular</h3>{MENU}</aside></div>",
    "reader comments": f"<article>{STORY}</article><section class=comments><h4>Ann</h4><p>I liked it, thanks.</p></section>",
    "search form": f"<form class=search><label>Find</label><input name=q><button>Go</button></form><div class=entry>{STORY}</div>",
    "list in the article": f"<main>{STORY}<ul><li>Keep a rope, which should be long.</li><li>Keep a lamp, and some oil.</li></ul></main>",
    "quotation": f"<main>{STORY}<blockquote>Keep calm, the captain said, and so we did.</blockquote></main>",
    "inline marks": "<main><p>Keep <b>bold</b> and <a href=/x>linked</a> words in a sentence that goes on for a while.</p></main>",
    "scripts and styles": f"<style>p{{}}</style><script>var a='<p>no</p>'</script><main>{STORY}</main><noscript>Turn it on</noscript>",
    "article in a widget": f"<nav>{MENU}</nav><div class=widget>{STORY}{STORY}</div><footer>All rights reserved</footer>",
    "plain text": "Keep this line of plain text, which has no markup at all.",
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of(name):
    page = PAGES[name]
    (text,) = main_text.fit_page_model().main_texts([page])
    expected = [" ".join(re.sub("<[^>]*>", "", part).split()) for part in re.findall(r"Keep.*?(?=</(?:p|h1|li|blockquote)>|$)", page)]
    assert text.split("\n\n") == expected


def test_choice_of_nodes_is_the_best_of_all_consistent_ones():
    chance = random.Random(2)
    for _ in range(200):
        nodes = [dom.Node("div", chance.randrange(i) if i else -1, 0) for i in range(chance.randint(1, 9))]
        odds = np.array([chance.uniform(-2, 2) for _ in nodes])
        best = 0.0
        for bits in range(1 << len(nodes)):
            kept = [bool(bits >> i & 1) for i in range(len(nodes))]
            if all(not k or i == 0 or kept[nodes[i].parent] for i, k in enumerate(kept)):
                best = max(best, sum(o for o, k in zip(odds, kept) if k))
        kept = main_text.consistent_choice(nodes, odds)
        assert all(not k or i == 0 or kept[nodes[i].parent] for i, k in enumerate(kept))
        assert abs(sum(o for o, k in zip(odds, kept) if k) - best) < 1e-9


def test_time_for_deep_nesting_grows_with_the_page():
    began = time.process_time()
    nodes = dom.parse("<div>" * 50_000 + "text" + "</section></div>" * 50_000)
    assert nodes[-1].text == "text" and time.process_time() - began < 30
