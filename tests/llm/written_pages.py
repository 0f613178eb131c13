"""Synthetic pages covering common site layouts, handwritten rather than produced by the training data generator.

« and » delimit a main-text block, excluding any text between ‹ and ›. The markers are stripped from the page.
"""

from __future__ import annotations

import re
from html import unescape

PARAGRAPH_1 = "«The council voted on Tuesday to rebuild the old harbour bridge, which has been closed since the floods.»"
PARAGRAPH_2 = "«Work is due to start in May and will take about two years, according to the engineers who drew up the plan.»"
PARAGRAPH_3 = "«Shop owners on both banks welcomed the decision, although some fear that the noise will keep visitors away.»"
TITLE = "«Harbour bridge to be rebuilt»"
BODY_HTML = f"<p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY_HTML}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/sport'>Sport</a></li></ul>"
COMMENT_TEXT = "I have lived next to that bridge for thirty years and I cannot believe how long this has taken them."
COMMENTS = "".join(
    f"<div class='comment'><b>reader{n}</b><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>"
    for n in range(10)
)
COMMENT_SECTION_HTML = (
    f"<section id='comments'><h2>10 comments</h2>{COMMENTS}</section>"
)
HEADER_HTML = (
    f"<header><a href='/'>Town Courier</a><nav>{NAV_LINKS_HTML}</nav></header>"
)
FOOTER_HTML = "<footer><p>&copy; 2020 Town Courier. All rights reserved.</p></footer>"
AD_TEXT = "Save forty per cent on garden furniture this weekend only, with free delivery to your door."

LAYOUTS = {
    "a category that sounds like frame": f"""{HEADER_HTML}<article class="post category-social">{ARTICLE_HTML}</article>
        {COMMENT_SECTION_HTML}{FOOTER_HTML}""",
    "a state that sounds like frame": f"{HEADER_HTML}<div class='content has-sidebar'>{ARTICLE_HTML}</div>{COMMENT_SECTION_HTML}{FOOTER_HTML}",
    "a topic that sounds like frame": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p>
        <section id="legal-status"><h2>«Legal status»</h2><p>{PARAGRAPH_2}</p></section><p>{PARAGRAPH_3}</p></article>{FOOTER_HTML}""",
    "an inline advert between paragraphs": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p>
        <ins class="advert">{AD_TEXT}</ins><p>{PARAGRAPH_2}</p></article>{FOOTER_HTML}""",
    "an inline advert inside a sentence": f"""<article><h1>{TITLE}</h1><p>«The vote was close,
        ‹<span class="ad"><span>Advert:</span> {AD_TEXT}</span>› but the mayor had her way.»</p>{BODY_HTML}</article>""",
    "an inline advert around blocks": f"""<article>{ARTICLE_HTML}<a class="sponsored-link" href="/buy"><div>{AD_TEXT}</div></a>
        <p>«A second vote follows in June.»</p></article>""",
    "harmless inline names": f"""<article>{ARTICLE_HTML}<p>«It is a <em class="legal-term">public good</em>, says the
        <a class="search-hit" href="/q">charter</a>.»</p></article>{FOOTER_HTML}""",
    "comments without a container": f"{HEADER_HTML}<div class='post tag-advertising'>{ARTICLE_HTML}</div>{COMMENTS}{FOOTER_HTML}",
    "a short article under a long thread": f"<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p></article>{COMMENT_SECTION_HTML * 5}",
    "comments inside the article": f"{HEADER_HTML}<article>{ARTICLE_HTML}{COMMENT_SECTION_HTML}</article>{FOOTER_HTML}",
    "a blog theme": f"""<body class="single has-sidebar comments-open"><div id="page">
        <header id="masthead"><h1 class="site-title"><a href="/">A blog about bridges</a></h1>
        <p class="site-description">Just another blog</p></header><div id="primary"><main>
        <article class="post-12 post type-post category-legal tag-cookies"><header class="entry-header">
        <h2 class="entry-title">{TITLE}</h2><div class="entry-meta">Posted on 3 May by Kim</div></header>
        <div class="entry-content">{BODY_HTML}<div class="sharedaddy sd-sharing"><h3>Share this:</h3>{NAV_LINKS_HTML}</div></div>
        <footer class="entry-footer">Posted in <a href="/town">Town</a></footer></article>
        <div id="comments"><ol class="commentlist">{f"<li><article><p>{COMMENT_TEXT}</p></article></li>" * 12}</ol>
        <div id="respond"><h3>Leave a Reply</h3><form><p>Your address will not be published.</p></form></div></div>
        </main></div><aside id="secondary"><h2>Archives</h2>{NAV_LINKS_HTML}</aside>{FOOTER_HTML}</div></body>""",
    "an encyclopedia": f"""<div id="navigation">{NAV_LINKS_HTML}</div><div id="content"><h1>«Aspirin»</h1><div id="bodyContent">
        <p>{PARAGRAPH_1}</p><h2 id="Side_effects">«Side effects»</h2><p>{PARAGRAPH_2}</p><h2 id="Advertising">«Advertising»</h2>
        <p>{PARAGRAPH_3}</p></div></div><div id="footer">This page was last edited on 3 May.</div>""",
    "a manual": f"""<div class="wy-nav-side">{NAV_LINKS_HTML}</div><div class="wy-nav-content"><div role="main">
        <section id="search-syntax"><h1>«Search syntax»</h1><p>{PARAGRAPH_1}</p><pre>«find --name bridge»</pre>
        <section id="form-fields"><h2>«Form fields»</h2><dl><dt>«name»</dt><dd>{PARAGRAPH_2}</dd></dl></section></section>
        </div>{FOOTER_HTML}</div>""",
    "a recipe": f"""{HEADER_HTML}<main><article><h1>«Ginger biscuits»</h1><p>{PARAGRAPH_1}</p><section id="cookie-dough">
        <h2>«Cookie dough»</h2><ul><li>«200 g flour»</li><li>«1 egg»</li></ul><ol><li>«Mix it all.»</li>
        <li>«Bake for ten minutes.»</li></ol></section></article></main>{FOOTER_HTML}""",
    "a form around the whole page": f"""<form id="aspnetForm"><div id="menu">{NAV_LINKS_HTML}</div><div id="main">{ARTICLE_HTML}</div>
        <div id="footer">Town Courier, 1 Quay Street</div></form>""",
    "a table layout": f"""<table><tr><td class="menu">{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td><td class="ads">{AD_TEXT}</td></tr>
        </table><p class="copyright">&copy; 1999 Town Courier</p>""",
    "meaningless names": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4">{f"<div class='x5'><a href='/u'>reader</a><p>{COMMENT_TEXT}</p></div>" * 8}</div></div>
        <div class="x6">&copy; Town Courier</div>""",
    "a cookie wall longer than the article": f"""<div class="cookie-consent"><h2>Your privacy</h2>
        {f"<p>{COMMENT_TEXT} {AD_TEXT}</p>" * 6}<button>Accept</button></div><main><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p></main>""",
    "a sidebar longer than the article": f"""{HEADER_HTML}<div class="layout sidebar-right"><div class="story">{ARTICLE_HTML}</div>
        <div class="sidebar">{f"<p>{COMMENT_TEXT}</p>" * 12}</div></div>{FOOTER_HTML}""",
    "teasers that are articles too": f"""{HEADER_HTML}<main><article>{ARTICLE_HTML}</article><section><h2>More news</h2>
        {f"<article><h3><a href='/n'>Ferry fares go up</a></h3><p>{COMMENT_TEXT}</p></article>" * 6}</section></main>""",
    "boxes inside the article": f"""<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><div class="newsletter-signup"><p>{AD_TEXT}</p>
        </div><p>{PARAGRAPH_2}</p><aside><p>{COMMENT_TEXT}</p></aside><p class="ad">{AD_TEXT}</p><p>{PARAGRAPH_3}</p>
        <div id="div-gpt-ad-1234">Advertisement</div></article>""",
    "figures, quotes and tables": f"""{HEADER_HTML}<article>{ARTICLE_HTML}<figure><img src="b.jpg" class="banner">
        <figcaption>«The bridge in 1950»</figcaption></figure><blockquote><p>«It was about time.»</p></blockquote>
        <table><thead><tr><th>«Year»</th><th>«Cost»</th></tr></thead><tbody><tr><td>«2021»</td><td>«4 million»</td></tr>
        </tbody></table></article>{FOOTER_HTML}""",
    "hidden text": f"""<article>{ARTICLE_HTML}<div hidden><p>{COMMENT_TEXT}</p></div>
        <p title="a hidden cost">«Tolls‹<span style="display:none"> cheap pills</span>› will rise.»</p></article>""",
    "custom elements": f"""<site-nav>{NAV_LINKS_HTML}</site-nav><article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><ad-slot>{AD_TEXT}</ad-slot>
        <rich-text><p>{PARAGRAPH_2}</p></rich-text></article><cookie-banner><p>{COMMENT_TEXT}</p></cookie-banner>""",
    "roles instead of tags": f"""<div role="banner">Town Courier</div><div role="navigation">{NAV_LINKS_HTML}</div>
        <div role="main">{ARTICLE_HTML}</div><div role="complementary"><p>{COMMENT_TEXT}</p></div>
        <div role="contentinfo">Town Courier, 1 Quay Street</div>""",
    "no headline": f"{HEADER_HTML}<div class='entry no-comments'>{BODY_HTML}</div>{COMMENT_SECTION_HTML}{FOOTER_HTML}",
    "a sponsored article": f"{HEADER_HTML}<article class='sponsored'>{ARTICLE_HTML}</article>{COMMENT_SECTION_HTML}{FOOTER_HTML}",
    "every paragraph in a box of its own": f"""{HEADER_HTML}<article><div><h1>{TITLE}</h1></div>
        {"".join(f"<div class='block'><div><p>{text}</p></div></div>" for text in (PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3))}
        </article>{COMMENT_SECTION_HTML}""",
    "a standfirst in the header": f"""{HEADER_HTML}<main><article><header><h1>{TITLE}</h1><p class="standfirst">{PARAGRAPH_1}</p>
        </header><div class="article-body"><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p></div></article></main>{FOOTER_HTML}""",
    "a headline in a hero above the columns": f"""{HEADER_HTML}<div class="hero"><h1>{TITLE}</h1></div><div class="container">
        <div class="row"><div class="col-md-8">{BODY_HTML}</div><div class="col-md-4"><div class="card"><h5>Archives</h5>
        {NAV_LINKS_HTML}</div></div></div></div>{FOOTER_HTML}""",
    "utility classes": f"""<nav class="flex gap-4">{NAV_LINKS_HTML}</nav><div class="mx-auto overflow-hidden">
        <h1 class="text-xl">{TITLE}</h1><div class="prose"><p>{PARAGRAPH_1}</p><div class="rounded overflow-hidden"><p>{PARAGRAPH_2}</p>
        </div><p>{PARAGRAPH_3}</p></div></div><div class="hidden"><p>{COMMENT_TEXT}</p></div>{FOOTER_HTML}""",
    "highlighted source code": f"""{HEADER_HTML}<article>{ARTICLE_HTML}<pre>«<code><span class="hljs-keyword">return</span> total
        <span class="hljs-comment"># the sum of all spans</span></code>»</pre><div class="highlight"><pre>«<span
        class="token comment">// close the gate</span> gate.close()»</pre></div></article>{FOOTER_HTML}""",
    "players with fallback text": f"""<article>{ARTICLE_HTML}<video src="a.mp4">Your browser cannot play this video.</video>
        <audio src="a.ogg"><p>Your browser cannot play this sound.</p></audio><canvas>A chart goes here.</canvas>
        <p>«A second vote follows in June.»</p></article>""",
    "text for screen readers": f"""<a class="skip-link" href="#main">Skip to content</a>{HEADER_HTML}<article>{ARTICLE_HTML}
        <p>«The <a href="/plan">plan‹<span class="sr-only"> (opens in a new tab)</span>›</a> is public.»</p>
        <h2 class="visually-hidden">End of article</h2></article>{FOOTER_HTML}""",
    "a body in two parts around an advert": f"""{HEADER_HTML}<div id="content"><h1>{TITLE}</h1><div class="story-body">
        <p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p></div><div class="ad-container">{AD_TEXT}</div><div class="story-body"><p>{PARAGRAPH_3}</p>
        </div></div>{FOOTER_HTML}""",
    "a list of tips": f"""{HEADER_HTML}<article><h1>«Three ways over the river»</h1><ol><li><h2>«By ferry»</h2><p>{PARAGRAPH_1}</p></li>
        <li><h2>«By bus»</h2><p>{PARAGRAPH_2}</p></li><li><h2>«On foot»</h2><p>{PARAGRAPH_3}</p></li></ol></article>{COMMENT_SECTION_HTML}""",
    "questions that fold out": f"""{HEADER_HTML}<main><h1>«Questions about the bridge»</h1><details><summary>«Why now?»
        </summary>
        <p>{PARAGRAPH_1}</p></details><details><summary>«How long?»</summary><p>{PARAGRAPH_2}</p></details></main>{FOOTER_HTML}""",
    "a poem": f"""{HEADER_HTML}<div class="poem"><h1>«Low tide»</h1><div class="stanza">«The boats lie down <br>in harbour
        mud»</div><div class="stanza">«and wait <br>for evening»</div></div>{FOOTER_HTML}""",
    "a live report of nested articles": f"""{HEADER_HTML}<main><article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><article><h2>«10:15»</h2>
        <p>{PARAGRAPH_2}</p></article><article><h2>«10:40»</h2><p>{PARAGRAPH_3}</p></article></article></main>{FOOTER_HTML}""",
    "a paywall and an author's box": f"""{HEADER_HTML}<article>{ARTICLE_HTML}<div class="paywall"><h3>Keep reading</h3><p>{AD_TEXT}</p>
        </div><div class="author-bio"><h4>About the author</h4><p>{COMMENT_TEXT}</p></div></article>{FOOTER_HTML}""",
    "a table of contents": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><div id="toc"><h2>Contents</h2>{NAV_LINKS_HTML}</div>{BODY_HTML}
        </article>{FOOTER_HTML}""",
    "a paragraph that is mostly links": f"""<article>{ARTICLE_HTML}<p>«See <a href="/a">the minutes of the council</a> and
        <a href="/b">the report of the engineers</a>.»</p><p>«A second vote follows in June.»</p></article>{FOOTER_HTML}""",
    "a quotation with its source": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><blockquote><p>{PARAGRAPH_2}</p>
        <footer>«The town engineer»</footer></blockquote><p>{PARAGRAPH_3}</p></article>{FOOTER_HTML}""",
    "reviews by readers": f"""{HEADER_HTML}<main><div class="product-description">{ARTICLE_HTML}</div><div id="reviews">
        <h2>Reviews</h2>
        {f"<div class='review'><b>reader</b><p>{COMMENT_TEXT}</p></div>" * 7}</div></main>{FOOTER_HTML}""",
    "upper-case markup without end tags": f"""<CENTER><A HREF=/>Home</A> | <A HREF=/n>News</A></CENTER><HR>
        <H1>{TITLE}</H1><P>{PARAGRAPH_1}<P><FONT SIZE=2>{PARAGRAPH_2}</FONT><P>{PARAGRAPH_3}<HR><ADDRESS>&copy; 1997 Town Courier
        </ADDRESS>""",
    "a heading closed by another level": f"{HEADER_HTML}<article><h1>{TITLE}</h2>{BODY_HTML}</article>{COMMENT_SECTION_HTML}{FOOTER_HTML}",
    "a link that is never closed": f"""<div class="menu"><a href="/">Home</div><div class="post">{ARTICLE_HTML}</div>
        <div class="footer">Town Courier</div>""",
    "a script without spaces": f"""{HEADER_HTML}<div class="article"><h1>«港の橋、再建へ»</h1><p>«議会は火曜日、橋の再建を決めた。»</p>
        <p>«工事は五月に始まる。»</p></div><div class="comments"><p>やっと決まって本当によかったと思います。</p></div>""",
    "an opinion column": f"""{HEADER_HTML}<div class="article tone-comment">{ARTICLE_HTML}</div><aside>{NAV_LINKS_HTML}</aside>{FOOTER_HTML}""",
    "calls to action": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><div class="cta-box"><p>{AD_TEXT}</p></div>
        <p>{PARAGRAPH_2}</p>
        <p class="read-more"><a href="/n">Read more: Ferry fares go up</a></p><p>{PARAGRAPH_3}</p></article>{FOOTER_HTML}""",
    "a stray end tag in a table": f"""{HEADER_HTML}<div class="post"><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p><table><tr><td>«2021»
        </div></td>
        <td>«4 million»</td></tr></table><p>{PARAGRAPH_2}</p></div>{COMMENT_SECTION_HTML}{FOOTER_HTML}""",
    "nested drawings and templates": f"""<article>{ARTICLE_HTML}<svg><svg><path/></svg><text>axis label</text></svg>
        <template><template></template><p>{COMMENT_TEXT}</p></template></article>{FOOTER_HTML}""",
    "a content management theme": f"""<div id="page-wrapper"><div id="header"><div class="region region-header">{NAV_LINKS_HTML}
        </div></div><div id="main-wrapper"><div id="content" class="column"><h1 class="page-title">{TITLE}</h1>
        <div class="node node-article"><div class="field field-name-body"><div class="field-items">
        <div class="field-item even">{BODY_HTML}</div></div></div></div></div><div id="sidebar-first" class="column">
        <div class="block"><h2>Poll</h2><p>{COMMENT_TEXT}</p></div></div></div>{FOOTER_HTML}</div>""",
    "a post inside a widget": f"""<div class="header section"><h1 class="title"><a href="/">Bridge notes</a></h1></div>
        <div class="main section"><div class="widget Blog"><div class="post hentry"><h3 class="post-title">{TITLE}</h3>
        <div class="post-body entry-content">{BODY_HTML}</div><div class="post-footer">Posted by Kim</div></div>{COMMENT_SECTION_HTML}
        </div></div><div class="sidebar section"><div class="widget Profile"><p>{COMMENT_TEXT}</p></div></div>""",
    "a page built from widgets": f"""{HEADER_HTML}<div class="builder"><div class="builder-widget builder-widget-heading">
        <div class="builder-widget-container"><h1>{TITLE}</h1></div></div><div class="builder-widget
        builder-widget-text-editor"><div class="builder-widget-container">{BODY_HTML}</div></div></div>{FOOTER_HTML}""",
    "a newsletter issue": f"""{HEADER_HTML}<article class="newsletter-post"><div class="post-header"><h1>{TITLE}</h1></div>
        <div class="body markup"><p>{PARAGRAPH_1}</p><div class="subscription-widget"><p>{AD_TEXT}</p></div><p>{PARAGRAPH_2}</p></div>
        </article>{COMMENT_SECTION_HTML}""",
    "a scientific paper": f"""{HEADER_HTML}<main><h1>{TITLE}</h1><section class="abstract"><h2>«Abstract»</h2><p>{PARAGRAPH_1}</p>
        </section><section id="results"><h2>«Results»</h2><p>{PARAGRAPH_2}</p></section><section id="discussion">
        <h2>«Discussion»</h2><p>{PARAGRAPH_3}</p></section></main>{FOOTER_HTML}""",
    "footnotes": f"""{HEADER_HTML}<article>{ARTICLE_HTML}<section class="footnotes"><ol><li>
        <p>«The floods came in the spring.»</p></li>
        <li><p>«See the minutes of 3 May.»</p></li></ol></section></article>{FOOTER_HTML}""",
    "notes in a guide": f"""<div class="docs-sidebar">{NAV_LINKS_HTML}</div><main><h1>{TITLE}</h1><p>{PARAGRAPH_1}</p>
        <div class="admonition note"><p class="admonition-title">«Note»</p><p>{PARAGRAPH_2}</p></div><p>{PARAGRAPH_3}</p>
        <div class="prev-next"><a href="/p">Previous</a> <a href="/n">Next</a></div></main>""",
    "a gallery with captions": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><div class="gallery"><figure><img src="a.jpg">
        <figcaption>{PARAGRAPH_1}</figcaption></figure><figure><img src="b.jpg"><figcaption>{PARAGRAPH_2}</figcaption></figure></div>
        </article>{FOOTER_HTML}""",
    "an interview": f"""{HEADER_HTML}<article><h1>{TITLE}</h1><p class="question">«Why now?»</p><p class="answer">{PARAGRAPH_1}</p>
        <p class="question">«How long?»</p><p class="answer">{PARAGRAPH_2}</p></article>{COMMENT_SECTION_HTML}{FOOTER_HTML}""",
    "a page about cookies": f"""{HEADER_HTML}<div class="cookie-policy"><h1>«Our use of cookies»</h1>{BODY_HTML}</div>
        <div class="cookie-banner"><p>{AD_TEXT}</p></div>{FOOTER_HTML}""",
    "names that a compiler made": f"""<div id="root"><div class="Header_root__a1B2c">{NAV_LINKS_HTML}</div>
        <div class="Layout_inner__Zx9Ad"><h1 class="Title_big__q8Rt">{TITLE}</h1><p class="css-1ad3kx">{PARAGRAPH_1}</p>
        <p class="css-9nav2z">{PARAGRAPH_2}</p><p class="css-77plq">{PARAGRAPH_3}</p></div>
        <div class="Footer_root__k3">Town Courier, 1 Quay Street</div></div>""",
    "paragraphs with random ids": f"""{HEADER_HTML}<article><h1 id="9f3c">{TITLE}</h1><p id="4ad7">{PARAGRAPH_1}</p>
        <p id="ad19">{PARAGRAPH_2}</p>
        <p id="0be2">{PARAGRAPH_3}</p></article>{FOOTER_HTML}""",
    "a ticker above the story": f"""{HEADER_HTML}<div class="breaking-ticker"><a href="/b">Ferry fares go up</a></div><main>
        <article>{ARTICLE_HTML}</article><div class="most-read"><h2>Most read</h2>{NAV_LINKS_HTML}</div></main>{FOOTER_HTML}""",
    "nested lists": f"""{HEADER_HTML}<main><h1>«Release notes»</h1><h2>«Version 2»</h2><ul><li>«Fixes»<ul><li>«The gate closes.»
        </li><li>«The lamps work.»</li></ul></li><li>«A new railing»</li></ul></main>{FOOTER_HTML}""",
    "a body that a script reveals": f"""<body style="display:none">{HEADER_HTML}<article>{ARTICLE_HTML}
        </article>{COMMENT_SECTION_HTML}{FOOTER_HTML}</body>""",
    "a header above a sidebar's own headline": f"""<div class="sidebar"><h1><a href="/">Bridge notes</a></h1>
        <p class="lead">{COMMENT_TEXT}</p>{NAV_LINKS_HTML}</div><div class="content container"><div class="post">{ARTICLE_HTML}</div>
        <div class="related"><h2>Related posts</h2>{NAV_LINKS_HTML}</div></div>""",
}


def build_labelled_page(name: str) -> tuple[str, str]:
    """Return the HTML and expected main text for the named layout."""
    blocks = (
        unescape(re.sub("‹[^›]*›|<[^>]*>", "", block))
        for block in re.findall("«([^»]*)»", LAYOUTS[name])
    )
    return re.sub("[«»‹›]", "", LAYOUTS[name]), "\n\n".join(
        " ".join(block.split()) for block in blocks
    )
