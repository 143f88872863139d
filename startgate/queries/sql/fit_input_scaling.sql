-- uses: numeric_inputs
SELECT input_name, n_train, train_mean, train_std, if(train_std = 0, 1, train_std) AS scale,
       (holdout_mean - train_mean) / if(train_std = 0, 1, train_std) AS holdout_shift
FROM (
    SELECT input_name,
           count(*) FILTER (split = 'train') AS n_train,
           avg(value) FILTER (split = 'train') AS train_mean,
           stddev_pop(value) FILTER (split = 'train') AS train_std,
           avg(value) FILTER (split = 'holdout') AS holdout_mean
    FROM numeric_inputs
    GROUP BY input_name
)
WHERE n_train > 0
