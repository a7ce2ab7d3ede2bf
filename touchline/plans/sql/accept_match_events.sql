{{match_answers}}
