-- The labels of the spending class and of the whole classifier path.
trim(tipo_transaccion) || '.' || trim(generica) || '.' || generica_nombre AS generica,
concat_ws('.', tipo_transaccion, generica, subgenerica, subgenerica_det, especifica,
          especifica_det, especifica_det_nombre) AS clasificador
