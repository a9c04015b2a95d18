"""Handwritten test sentences, independent of the example generator. PII spans are enclosed in < and >. All PII is fictitious."""

PII_SENTENCES = [
    "Please contact <John Smith> before the end of the month.",
    "We were met at the gate by Mr <Brown>, who had the keys.",
    "The lease was drawn up for <Maria Gonzalez> and her two sons.",
    "According to Dr. <Okonkwo>, the wound will heal within a week.",
    "<Sarah Whitfield> has asked to move her appointment to Friday.",
    "I spoke with <Peter J. Lindqvist> about the broken boiler.",
    "Hello, my name is <Tobiah Wrenfield> and I would like a refund.",
    "The parcel was left with Mrs <Abernathy> next door.",
    "Our new treasurer, <Priya Raman>, starts in April.",
    "Thanks again to <Kwame Boateng> for lending us the van.",
    "Witnesses saw <Thandiwe> leave shortly after nine.",
    "You can reach the flat on <020 7946 0958> after six.",
    "If nobody answers, try <07700 900123> instead.",
    "Her mobile is <202 555 0173>, but she rarely picks up.",
    "Ring us on <0161 496 0732> to book a table.",
    "For a quote, call <555-0142> and ask for the workshop.",
    "Son numéro est le <06 39 98 12 34>, je crois.",
    "The landlord (<312-555-0188>) wants the rent in cash.",
    "She paid with Visa <4111 1111 1111 1112>, which the till refused.",
    "His social security number, <219-09-9999>, was printed on the envelope.",
    "Write to <harriet [at] example [dot] org> for a copy.",
    "The router answers at <2001:db8:85a3:11f0:42c1:8a2e:0370:7334> now.",
]
CLEAN_SENTENCES = [
    "The treaty was signed by Great Britain and the United States in 1846.",
    "Scores were 12 15 18 21 24 over the five rounds.",
    "Your order 4929173650281147 has left the warehouse.",
    "The counter stood at 7301946285510394 when the run ended.",
    "She studied at George Washington University and later at Imperial College.",
    "The ferry leaves San Diego for Catalina Island twice a day.",
    "The city had 1 284 507 inhabitants in 2011, up from 998 120.",
    "ISBN 978-0-306-40615-7, second edition, 412 pages.",
    "The report was published by Northern Rail on 14 March 2019.",
    "A request takes 35 ms. Caching brings that down to 4.",
    "Don't miss Tuesday's match against Real Madrid.",
    "The years 1914 1918 1939 1945 are carved above the door.",
    "Call the function twice and compare 1024 with 2048.",
    "The graphics card draws 250 watts at 1800 MHz.",
    "Turn left on Victoria Street and cross Tower Bridge.",
    "The job id is 3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e3f4a5b.",
    "Dear customers, the shop will close at 17:30 on New Year's Eve.",
    "The Supreme Court heard the case in October Term 2004.",
    "Lottery numbers: 14 23 31 38 45, bonus 12.",
    "The timestamp 1609459200 marks the start of 2021.",
    "Machine Learning and Data Mining are taught in the spring.",
    "Part 410-2275 fits all models built since 1998.",
]
