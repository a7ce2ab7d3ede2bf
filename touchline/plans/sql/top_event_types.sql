WITH {{type_ranks}}
SELECT * FROM type_ranks WHERE type_rank <= 10
