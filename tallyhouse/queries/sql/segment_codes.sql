-- The score codes of each customer segment.
SELECT segment, unnest(string_split(codes, ' ')) AS rfm_score
FROM (VALUES
    ('Champions', '445 454 455 544 545 552 553 554 555'),
    ('Loyal_Customers', '335 343 344 345 354 355 434 435 444 543'),
    ('Potential_Loyalists', '342 351 352 353 451 452 453 531 532 533 541 542 551'),
    ('New_Customers', '311 312 313 314 321 322 411 412 421 422 511 512'),
    ('At_Risk', '113 114 115 124 125 144 145 154 155 214 215'),
    ('Cannot_Lose', '111 112 121 122 123 141 142 143 213 221 222 223 231'),
    ('Promising', '244 245 254 255 323 324 325 334'),
    ('Need_Attention', '232 233 234 235 241 242 243 251 252 253')) AS listed(segment, codes)
