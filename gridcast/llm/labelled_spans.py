"""A small labelled table for the personal-data tagger: every line is a text in which
``[kind:...]`` marks a span. All people, addresses and numbers are made up."""

EXAMPLES = """\
call me at [phone:(555) 201-3344] after six
my number is [phone:555-201-7788] thanks
phone [phone:555 201 9911] or write
tel. [phone:020 7946 0018] office
reach the desk on [phone:0171 555 0199] today
fax [phone:(030) 5550 1234] only
mobile: [phone:0151-555-01234]
ring [phone:212.555.0147] for details
Telefon [phone:030 555 01 77] bitte
téléphone [phone:01 55 50 12 34] le matin
teléfono [phone:91 555 01 23] por la tarde
call [phone:(044) 555-0166] now
contact [phone:555-0123] for keys
phone number [phone:5552013344] again
card [card:4929 1234 5678 9012] expires soon
paid with [card:4929-1234-5678-9012] yesterday
card number [card:4929123456789012] was declined
credit card [card:5500 0000 1111 2222] on file
Karte [card:5500 1234 1234 1234] gesperrt
carte [card:3700 123456 12345] perdue
tarjeta [card:3700 654321 54321] nueva
write to [email:jürgen@post.example] soon
mail [email:rené.b@bücher.example] please
address [email:núria@correo.example] works
send it to [email:o'neil@mail] today
write to [email:jane at example dot org] soon
mail [email:tom at post dot com] please
contact [email:mary dot poe at mail dot example dot net] today
or [email:info (at) shop (dot) de] works
reach us: [email:kim [at] lab [dot] edu]
my address is [email:sam99 at home dot com]
send to [email:office at town dot gov] or call
[email:ann at web dot io]
[email:lee AT firm DOT org]
[email:eva at mill dot de], or [email:max dot orr at lake dot com]
[email:ida at barn dot org] and [email:jon dot ray at farm dot net]
both [email:una at pier dot com], [email:gus at dock dot com]
ask [email:news at paper dot co dot uk] first
look at the dot on the map
a red dot and a blue one
stare at this dot for long
he stood at that dot again
she pointed at a dot in space
the polka dot dress
connect dot to dot
put a dot after it
at noon a dot appeared
they met at the dot counter
we work at a dot plant
wait at the dot crossing
arrived on the dot at six
host [ip:10.0.0.x1] is down
server [ip:192.168.001.300] answered
ping [ip:10.20.30] failed
version 4.0 was released
under the license, version 2.0.
version 3.11.2 is out
CC BY-NC 4.0.
in 2019 and 2020 we moved
between 1998 - 2004 the river rose
on 12/05/2021 at 10:30
am 24.12.2020 um 18:00
le 3 mars 2015
page 12 of 340
section 4.2.1 covers it
the price is 1,299.99 now
it costs 20 euros
about 3.5 million people
15% of 200 voters
room 101 on floor 3
order 100045 shipped
order number 20231105001 shipped
invoice 2023-00451 is open
token = "9f86d081884c7d659a2f"
token = "186661156f3f9905942d70850a01cbf23a203f82"
hash a94a8fe5ccb19ba61c4c0873d391e987982fbbd3 matches
commit 4f2e1a9 fixed it
id 0123456789012345 in the log
the record 9000426309966109 was moved
value 5927243074273351!! again
isbn 978-3-16-148410-0 in print
scores 3 4 5 6 7 in a row
numbers 1 2 3 4
12 34 56 78 90 are even and odd
1000 2000 3000 4000 steps
a 4x4 and a b2b deal
the 1st and 2nd of 3
follow @someone there
look @ this
mp3 and h264 files
temperature -12.5 to 30.1
coordinates 52.5200 13.4050
zip 10115 Berlin
10 20 30
7 8
"""
