WITH {{type_ranks}}
SELECT * FROM type_ranks
