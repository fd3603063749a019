"""Synthetic HTML pages modelled on common site builders.

In the templates, ``[words]`` marks main text, ``@`` expands to a sentence of main text and ``~``
expands to a sentence of boilerplate.
"""

import re
from itertools import count

_MENU = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 5 + "</ul>"

_SITES = {
    "blog": f"""<div id=page class=site><header id=masthead class=site-header>
        <h1 class=site-title><a href=/>A blog</a></h1><p class=site-description>~</p></header>
        <div id=content class=site-content><div id=primary class=content-area><main id=main>
        <article id=post-12 class="post-12 post type-post status-publish hentry tag-social">
        <header class=entry-header><h1 class=entry-title>[A title]</h1></header>
        <div class=entry-content><p>@</p><h2 class=wp-block-heading>[A part]</h2><p>@</p>
        <ul class=wp-block-list><li>[One]</li><li>[Two]</li></ul><p><em>@</em></p>
        <div class="sharedaddy sd-sharing-enabled">{_MENU}</div></div>
        <footer class=entry-footer>Posted in <a href=/>News</a></footer></article>
        <div id=comments class=comments-area><h2 class=comments-title>2 thoughts</h2>
        <ol class=comment-list><li class=comment><article><p>~ ~ ~ ~</p></article></li></ol></div>
        </main></div><aside id=secondary class=widget-area><p>~</p></aside></div></div>""",
    "utility classes": """<div class="min-h-screen bg-white"><div class="mx-auto max-w-3xl px-4">
        <article class="prose lg:prose-xl"><h1 class="text-3xl font-bold">[A title]</h1>
        <div class="mt-4 flex flex-col gap-2 text-gray-700 dark:text-gray-200 leading-relaxed">
        <p class="mb-4 text-base">@</p>
        <div class="ad my-4 flex items-center justify-center rounded border text-sm">~</div>
        <p class="mb-4 text-base">@</p></div></article></div></div>""",
    "manual": f"""<div class=related role=navigation>{_MENU}</div><div class=document>
        <div class=bodywrapper><div class=body role=main><section id=search-trees>
        <h1>[Search trees]</h1><p>@</p><section id=cookie-handling>
        <h2>[Cookie handling]</h2><p>@</p>
        <div class="highlight-python notranslate"><div class=highlight><pre>[x = 1]</pre>
        </div></div>
        </section><section id=usage><h2>[Usage]</h2><dl><dt>[size]</dt><dd>
        <p>@</p></dd></dl></section>
        </section></div></div>
        <div class=sphinxsidebar role=navigation><h3>Contents</h3>{_MENU}</div>
        </div><div class=footer>~</div>""",
    "news": f"""<div class=cookie-banner><p>~ ~</p><button>Accept</button></div><nav>{_MENU}</nav>
        <main><div class=breadcrumbs><a href=/>Home</a> / News</div><article><header>
        <h1>[A headline]</h1><p class=standfirst>@</p></header>
        <figure><img src=x><figcaption>[A picture]</figcaption></figure>
        <div class=article-body><p>@</p><aside>~</aside><p>@</p>
        <div class=advertisement>Advert</div>
        <blockquote><p>@</p></blockquote><div class=newsletter-signup>
        <p>~</p><form><input></form></div>
        <p><strong>@</strong></p></div></article>
        <section class=related-articles><article><h2><a href=/>More</a></h2>
        <p>~</p></article></section>
        </main><footer><p>~</p></footer>""",
    "teasers first": """<div class=top-stories><article><h2><a href=/>Other</a></h2>
        <p>~</p></article>
        </div><article><h1>[A title]</h1><p>@</p><p>@</p></article>""",
    "only teasers marked": """<div class=teasers><article><h2><a href=/>Other</a></h2><p>~</p>
        </article></div><div class=story><h1>[A title]</h1><p>@</p><p>@</p></div>
        <div class=related><article><h2><a href=/>More</a></h2><p>~</p></article></div>""",
    "only comments marked": """<div class=story><h2>[A title]</h2><p>@</p><p>@</p><p>@</p></div>
        <div id=comments><article class=comment><p>~</p></article></div>""",
    "sections side by side": f"""<nav>{_MENU}</nav><main><section><h1>[A title]</h1><p>@</p>
        </section><section><h2>[A part]</h2><p>@</p></section><section><h2>[The last]</h2><p>@</p>
        </section><section class=comments><h2>Comments</h2><p>~ ~</p></section></main>""",
    "comments inside": """<article><h1>[A title]</h1><p>@</p><p>@</p><section class=comments>
        <h2>Comments</h2><div class=comment><p>~ ~ ~ ~ ~ ~</p><p>~ ~ ~</p></div>
        </section></article>""",
    "comments unnamed": """<main><article><h1>[A title]</h1><p>@</p></article>
        <section><h2>What readers say</h2><p>~ ~ ~ ~ ~</p><p>~ ~ ~ ~</p></section></main>""",
    "data": """<article><h1>[A title]</h1><p>@</p><table><caption>[Sizes]</caption><thead><tr>
        <th>[Name]</th><th>[Size]</th></tr></thead><tbody><tr><td>[Oak]</td><td>[12]</td></tr><tr>
        <td><a href=/>[Elm]</a></td><td>[9]</td></tr></tbody></table></article>""",
    "sections": """<main><article><section><h1>[A title]</h1><p>@</p></section><section>
        <h2>[A part]</h2><p>@</p></section><section><h5>[Notes]</h5><ol><li>@</li>
        <li><a href=/>[A source]</a></li></ol></section></article></main>""",
    "columns": f"""<div id=header><h1>A site</h1>{_MENU}</div><div class=container><div class=row>
        <div class="col-md-8 content"><h1>[A title]</h1><p>@</p><p>@</p><p>@</p></div>
        <div class="col-md-4 sidebar"><h3>About</h3><p>~ ~</p></div></div></div>
        <div id=footer>~</div>""",
    "site name above": f"""<div class=site-header><h1>A site</h1></div><div class=menu>{_MENU}</div>
        <div class=post><h2>[A title]</h2><p>@</p><p>@</p></div><div class=comments>
        <p>~ ~</p></div>""",
    "title apart": """<main><h1>[A title]</h1><article><p>@</p><p><i>@</i></p></article></main>""",
    "verse": """<article><h1>[A poem]</h1><div class=stanza>[Short line]<br>[Another]<br>[A third]
        </div><div class=stanza>[The last]</div></article>""",
    "flat": f"<body><h1>[A title]</h1><p>@</p><h2>[A part]</h2><p>@</p><hr>{_MENU}</body>",
    "form around": f"""<form id=aspnetForm><div id=nav>{_MENU}</div><div id=mainContent>
        <h1>[A title]</h1><div>@</div><div>@</div></div><div id=footer>~</div></form>""",
}


def _page(template):
    counter = count()
    html = re.sub(
        "@", lambda _: f"[Sentence {next(counter)} of the story is this one.]", template
    )
    html = html.replace(
        "~", "Some other words that are no part of the story stand here."
    )
    return re.sub(r"[][]", "", html), "\n".join(re.findall(r"\[(.*?)]", html))


SITES = {name: _page(template) for name, template in _SITES.items()}
