"""A small labelled table of page layouts, made up to train the main-text classifier.

Each page is a list of (keep, markup) fragments; ``keep`` tells whether the text that starts in the
fragment belongs to the article.
"""

LONG = "The council met on Tuesday to discuss the new bridge, and after a long debate most members agreed to fund it next year."
LONGER = f"{LONG} Residents had asked for it since the flood, when the old crossing was closed for months. {LONG}"
MIDDLE = "Work will begin in spring and last about two years."
MENU = '<li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li>'

LABELLED_PAGES = [
    [
        (False, f"<body><nav><ul>{MENU}</ul></nav><div class='ad'>Buy two pairs of shoes and get one for free today.</div>"),
        (True, f"<article><h1>New bridge agreed</h1><p>{LONG}<p>Yes.</p><p>{MIDDLE}</p><p>{LONGER}</p><p>The end.</p></article>"),
        (False, "<footer>&copy; The Daily Example. All rights reserved by the publisher and its partners.</footer></body>"),
    ],
    [
        (False, f"<header><h1>The Daily Example</h1><p>{MIDDLE}</p></header><main>"),
        (True, f"<h1>Bridge</h1><p>{LONG}</p><ul><li>Cost: ten million</li><li>Length: <a href='/m'>200 m</a></li></ul>"),
        (False, f"<aside><h3>Read next</h3><p>{LONG}</p></aside>"),
        (True, f"<blockquote>{MIDDLE}</blockquote><p><a href='/s'>Source of the story</a></p>"),
        (False, f"<div id='comments'><h3>3 comments</h3><p>{LONG}</p><p>I agree.</p></div></main>"),
        (False, f"<div class='cookie-notice'>{LONG}</div>"),
    ],
    [
        (False, f"<div><ul>{MENU}</ul></div><div><a href='/l'>Log in</a> or <a href='/r'>register now</a></div>"),
        (True, f"<div><h1>New bridge agreed by the council</h1><p>{LONG}</p><p>{MIDDLE}</p><p>{LONGER}</p></div>"),
        (False, "<div><a href='/1'>Older posts</a> <a href='/2'>Newer posts</a></div><div>Copyright 2024</div>"),
    ],
    [
        (False, f"<table><tr><td>{MENU}</td></tr></table>"),
        (True, f"<div><p>{LONGER}</p><p>{LONG}</p><p>{MIDDLE}</p><p>{LONGER}</p></div>"),
        (False, f"<form><p>{MIDDLE}</p><label>Your name</label></form><div class='sidebar'><p>{LONGER}</p></div>"),
        (False, "<div><a href='/t'>Terms of use</a> | <a href='/p'>Privacy</a> | <a href='/j'>Jobs with us</a></div>"),
    ],
    [
        (False, "<div>Menu</div><div><a href='/x'>Skip to content</a></div>"),
        (True, f"<section><h2>Why the bridge was closed in the year of the flood</h2><p>{LONG}</p><p>{LONG}</p></section>"),
        (False, f"<div class='share'>{MIDDLE}</div><div class='newsletter'>{LONG}</div><div>Page 1 of 2</div>"),
    ],
    [
        (True, f"<p>{LONG}</p>"),
    ],
    [
        (True, "<article><h1>Notes</h1><p>One.</p><p>Two.</p><p><a href='/n'>Three</a></p><p>Four.</p></article>"),
    ],
    [
        (False, "<div>Weather</div><div>Tuesday</div>"),
        (True, "<article><p><a href='/n'>A link alone</a></p><ul><li><a href='/o'>Another</a></li><li>Last</li></ul></article>"),
        (False, "<div>Nothing else</div>"),
    ],
    [
        (False, "<div>Top</div>"),
        (True, "<main><p>Closed today.</p><p><a href='/m'>Map</a></p><p>Thanks</p></main>"),
    ],
    [
        (True, "<article><p>Soon.</p></article>"),
        (False, "<footer>Contact us</footer>"),
    ],
    # Pages whose markup names no article: words and links of a block and its neighbours must tell.
    [
        (False, f"<div><ul>{MENU}</ul></div>"),
        (True, f"<div class='layout'><h2>Bridge news</h2><p>{LONG}</p><p>They said yes.</p><p>{LONGER}</p><h3>Costs</h3><p>{MIDDLE}</p></div>"),
        (False, "<div>Copyright 2024</div><div><a href='/t'>Terms</a></div>"),
    ],
    [
        (False, "<div>The Daily Example</div><div><a href='/h'>Home</a> <a href='/w'>World</a> <a href='/s'>Sport</a></div>"),
        (True, f"<div><h1>Agreed</h1><p>{LONGER}</p><p>No.</p><p>{MIDDLE}</p><p>Why now?</p><p>{LONG}</p><p>It is late.</p></div>"),
        (False, "<div><a href='/1'>Older posts</a></div><div>All rights reserved</div>"),
    ],
    [
        (False, f"<table><tr><td><a href='/h'>Home</a></td><td><a href='/n'>News</a></td></tr></table><ul>{MENU}</ul>"),
        (True, f"<div><h2>Two years</h2><ul><li>Bridge</li><li>Road to the bridge</li><li>Lights</li></ul><p>{LONG}</p><p>Done.</p></div>"),
        (False, "<div><a href='/p'>Print this page</a></div><div>Page 1 of 2</div>"),
    ],
    [
        (False, "<p><a href='/h'>Home</a> &gt; <a href='/n'>News</a></p>"),
        (True, f"<h1>Flood</h1><p>Day one.</p><p>{MIDDLE}</p><p>Day two.</p><p>{MIDDLE}</p><p>{LONG} <a href='/d'>More</a></p>"),
        (False, "<ul><li><a href='/a'>Five things to know about floods</a></li><li><a href='/b'>How bridges are built today</a></li></ul>"),
    ],
    [
        (False, "<div>Menu</div><div>Search</div>"),
        (True, f"<section><div>{LONG}</div><div>{LONGER}</div><div>{MIDDLE}</div><div>{LONG}</div></section>"),
        (False, "<div>Share</div><div>Print</div>"),
    ],
    [
        (True, "<h1>Short notice</h1><p>The bridge is closed.</p>"),
    ],
    [
        (False, f"<div class='sidebar'><h3>Notes</h3><p>{MIDDLE}</p><p>Yes.</p></div><div class='site-footer'><p>{LONG}</p></div>"),
        (True, f"<h2>Open again</h2><p>{MIDDLE}</p>"),
        (False, f"<div class='comments-list'><p>{LONG}</p><p>So true.</p></div>"),
    ],
    # A line of links, or a short line, belongs to the text it stands in; the same line among links does not.
    [
        (False, "<p><a href='/h'>Home</a></p><p><a href='/n'>News of the day</a></p><p><a href='/s'>Sport</a></p>"),
        (True, f"<div><p>{LONG}</p><p><a href='/r'>Read the report</a></p><p>{LONGER}</p><div>Yes, they said.</div><p>{LONG}</p></div>"),
        (False, "<p><a href='/t'>Terms of use</a></p><p><a href='/p'>Privacy</a></p><p><a href='/j'>Jobs with us</a></p>"),
    ],
    [
        (False, "<div><a href='/h'>Home</a></div><div><a href='/n'>News</a></div><div>Tuesday</div><div><a href='/s'>Sport</a></div>"),
        (True, f"<div>{LONG}</div><div>Nobody spoke.</div><div>{LONG}</div><div><a href='/m'>Map of the bridge</a></div><div>{LONGER}</div>"),
        (False, "<div><a href='/t'>Terms</a></div><div>Version 2</div><div><a href='/p'>Privacy</a></div>"),
    ],
    [
        (False, f"<ul>{MENU}</ul>"),
        (True, f"<p>{LONG}</p><p><a href='/v'>Watch the debate</a></p><p>{LONG}</p><div>No one else did.</div><p>{MIDDLE}</p>"),
        (False, f"<ul>{MENU}</ul><div>Top of page</div>"),
    ],
    # In a marked article everything counts but what is named as furniture, however short or linked.
    [
        (True, "<article><div>Soon</div><p>See <a href='/m'>this map</a></p><div>A</div><div><a href='/b'>B</a></div><p>C <a href='/d'>D</a></p>"),
        (False, f"<div class='share-buttons'><a href='/f'>Share</a> <a href='/g'>Send to a friend</a></div><nav><ul>{MENU}</ul></nav>"),
        (True, f"<div>One more thing</div><p>{LONG}</p><div>End</div>"),
        (False, "<aside><a href='/r'>Read next</a><p>Short</p><div><a href='/x'>Another story that people liked a lot</a></div></aside></article>"),
    ],
    [
        (False, "<div><a href='/h'>Home</a></div><article><div class='ad'><a href='/s'>Buy shoes</a></div>"),
        (True, "<div>Text</div><div>More text</div><p>E</p><p>F <a href='/g'>G</a> H</p><div><a href='/i'>I</a> J</div><div>Last</div>"),
        (False, "<footer><a href='/t'>Tags</a><p>Bridge</p></footer><div class='comments'><a href='/l'>Log in to answer</a></div></article><div>Up</div>"),
    ],
    [
        (True, "<article><p><a href='/w'>Anna Bell</a>, Tuesday</p><p>Text</p></article>"),
    ],
]
