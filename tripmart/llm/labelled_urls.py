"""A small labelled URL table to start a URL filter with. All hosts are invented."""

#: Pages of text worth reading: articles, manuals, forums, encyclopedias, blogs.
WANTED = """
https://www.citynews.example/en/2021/05/bridge-opens-to-cyclists
https://news.harbour-post.example/articles/48213
https://www.daily-courier.example/politics/council-votes-on-budget.html
https://nl.stadskrant.example/nieuws/fietspad-krijgt-verlichting
https://docs.treelib.example/guide/getting-started.html
https://docs.query-engine.example/reference/functions/window
https://en.openpedia.example/wiki/Bicycle_sharing_system
https://de.openpedia.example/wiki/Fahrrad
https://fr.openpedia.example/wiki/Histoire_de_la_bicyclette
https://blog.gardener.example/2019/03/how-to-prune-an-apple-tree
https://blog.physicsnotes.example/posts/why-the-sky-is-blue/
https://forum.woodworking.example/t/best-glue-for-oak/1932
https://forum.astronomy.example/viewtopic.php?t=5521
https://www.university.example/department/history/lectures/12
https://library.university.example/theses/2018/river-sediment
https://www.museum.example/en/collection/paintings/204
https://www.recipes-at-home.example/soups/leek-and-potato
https://cooking.example/fr/recettes/tarte-aux-pommes
https://www.health-service.example/conditions/asthma
https://www.weather-office.example/climate/reports/2020
https://www.travelnotes.example/es/ciudades/sevilla.html
https://m.travelnotes.example/de/staedte/hamburg
https://stories.example/short/the-lighthouse-keeper
https://www.poetry-archive.example/poem/173
https://www.science-journal.example/issue/14/article/3
https://code.example/project/parser/readme
https://answers.programming.example/questions/88123/how-to-sort-a-list
https://answers.gardening.example/questions/412/yellow-leaves
https://www.law-review.example/volume/55/essay
https://www.parliament.example/debates/2017-06-21
https://handbook.sailing.example/knots/bowline
https://www.filmreviews.example/review/the-long-river
https://music-history.example/en/baroque/782.html
https://www.chess-school.example/en/lessons/61
http://www.village-history.example/en/church/
http://m.birdwatch.example/fr/especes/530
http://blog.languages.example/de/grammatik/77
http://blog.trainspotter.example/es/viajes/318
https://maps-and-plans.example/en/essay/940
https://www.mathematics.example/en/proofs/256.html
https://www.evening-news.example/articles/harbour-festival-returns
https://www.regional-news.example/en/articles/school-gets-new-library
https://www.sports-news.example/articles/782/cup-final-report
https://docs.imagelib.example/reference/resize.html
https://docs.webframework.example/guide/routing
https://wiki.roleplayers.example/wiki/Dragon
https://wiki.railways.example/wiki/Steam_locomotive
https://blog.carpenter.example/2020/11/a-simple-bookshelf
https://blog.teacher.example/posts/reading-with-children
https://blog.cyclist.example/en/2022/07/along-the-river
https://forum.beekeeping.example/t/winter-feeding/204
https://forum.linux-users.example/viewtopic.php?t=118
https://answers.cooking.example/questions/77/why-does-bread-rise
https://www.university.example/lectures/economics/8
https://journal.archaeology.example/issue/9/article/12
https://www.history-magazine.example/articles/the-old-canal
https://library.poems.example/author/44/poem/3
https://www.geology-museum.example/en/collection/minerals
https://www.bookreviews.example/review/winter-journey
https://stories.children.example/short/the-brave-hedgehog
""".split()

#: Pages without text worth reading: gambling, adult offers, shops for pills, link farms, logins, carts, trackers.
UNWANTED = """
https://www.best-casino-bonus.example/free-spins
https://casino-royal-slots.example/play-now
https://online-poker-jackpot.example/win/big
https://betting-tips-casino.example/odds?aff=22
https://free-slots-jackpot.example/bonus/claim
http://hot-xxx-videos.example/free/cams
http://sexy-cams-live.example/xxx/join
http://adult-dating-xxx.example/signup
http://free-porn-tube.example/watch/xxx/991
http://porn-pics-hot.example/gallery/xxx
http://cheap-pills-online.example/buy/viagra
http://buy-viagra-cheap.example/order-now
http://discount-pharmacy-pills.example/cheap/cialis
http://cheap-replica-watches.example/buy-now
http://buy-cheap-followers.example/order
http://payday-loans-fast.example/apply-now
http://quick-cash-loans.example/apply-now?aff=7
http://get-rich-crypto-bonus.example/claim-now
http://crypto-doubler-free.example/claim/bonus
http://click-here-free-prize.example/winner/claim
http://free-download-crack.example/keygen/download-now
http://warez-crack-serial.example/download/keygen
http://free-movies-torrent.example/download-now/4411
http://mp3-free-download.example/download.php?id=9
http://seo-backlinks-cheap.example/links/page/882
http://link-directory-free.example/links/submit
http://ads.tracker.example/click?id=123
http://ads.banner-click.example/adserver/click
http://track.adserver.example/pixel.gif?u=1
http://www.shop.example/cart/checkout
http://www.webshop.example/cart/add?item=5
http://store.example/checkout/basket/login
https://accounts.example/login?next=/home
https://www.portal.example/user/login
https://members.example/signup/register
https://www.bank-verify-login.example/account/verify
https://secure-account-verify.example/login/confirm
http://parked-domain-for-sale.example/buy-now
http://domain-for-sale.example/offers
http://www.coupon-codes-discount.example/deals/buy-now
https://mega-casino-spins.example/bonus/play-now
https://lucky-jackpot-casino.example/free-spins?aff=3
https://live-betting-bonus.example/odds/win
http://free-xxx-cams.example/live/watch
http://adult-cams-dating.example/join/free
http://hot-porn-videos.example/watch/221
http://online-pharmacy-cheap.example/buy/pills
http://cheap-viagra-pills.example/order-now
http://buy-replica-bags-cheap.example/order
http://instant-payday-cash.example/loans/apply-now
http://free-crypto-bonus.example/claim
http://free-prize-winner.example/click/claim
http://free-crack-download.example/serial/download-now
http://torrent-movies-free.example/download/9
http://cheap-backlinks-seo.example/links/buy
http://ads.click-tracker.example/click?id=8
http://pixel.tracker-ads.example/pixel.gif?u=2
http://www.shoestore.example/cart/checkout
https://login.webmail.example/account/login
https://verify-account-login.example/account/confirm
""".split()
