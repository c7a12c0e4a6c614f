"""A synthetic export small enough to compute every expected report by hand."""

USERS = """\
1::M::25::4::02139
2::F::35::7::02139
3::M::18::12::94110
4::M::56::1::10001-1234
5::F::18::0::60614
10::M::45::3::02139
"""

MOVIES = """\
1::Iron Harbor (1995)::Action|Drama
2::Harbor (1995)::Comedy
3::Night Train: Part II (1988)::Drama|Thriller
4::"Quiet" Café, The (1999)::Romance
5::Unseen (2000)::Action
10::Long Road (1972)::Action|Western
"""

RATINGS = """\
1::1::5::1000
1::2::5::1001
1::3::5::1002
1::10::4::1003
2::1::1::1004
2::5::5::1005
3::1::4::1006
3::2::4::1007
3::10::5::1008
4::3::5::1009
10::10::5::1010
10::4::3::1011
"""

TITLES = "Iron Harbor (1995)"
THRESHOLD = 2

EXPECTED_REPORTS = {
    "active_users": "1\t4\n3\t3\n",
    "genres_of_titles": "Action,Comedy,Drama\n",
    "youngest_zipcodes": "10001-1234\t56.0\n02139\t35.0\n60614\t18.0\n94110\t18.0\n",
    "top_raters": (
        "UserId Age Gender \tCount\t\n"
        "1 25\t\tM \t4\n3 18\t\tM \t3\n10 45\t\tM \t2\n2 35\t\tF \t2\n4 56\t\tM \t1\n"
    ),
    "movies_in_rating_band": (
        "10\tLong Road (1972)\tAction|Western\t4.67\n1\tIron Harbor (1995)\tAction|Drama\t4.50\n"
    ),
}
